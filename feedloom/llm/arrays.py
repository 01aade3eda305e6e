"""Long columns of fixed-width numbers, moved between tasks as blocks.

Statistics over all words of a corpus have as many rows as the corpus has words.  As numpy
arrays they are small and fast to sort, so each task cuts its arrays by the range of a hash
key and sends one row per range: the number of the range and, as binary cells, the columns.
Ranges hold equal shares of the keys, whatever the keys mean; repeats of one key should be
merged before they are sent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def release_memory() -> None:
    """Give freed memory back to the machine: Spark keeps Python workers, and what they hold, for later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


#: Bytes of text for each range that one task works on.
RANGE = 12 << 20


def range_count(docs: DataFrame, text_col: str = "text", size: int | None = None) -> int:
    """How many ranges to exchange what comes from these texts in, so that a range is as large for any corpus."""
    return 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // (size or RANGE)


def ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of 64-bit numbers each key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def ddl(columns: dict[str, str]) -> str:
    return "part int, " + ", ".join(f"{name} binary" for name in columns)


def schema(columns: dict[str, str]) -> pa.Schema:
    return pa.schema([("part", pa.int32())] + [(name, pa.binary()) for name in columns])


def pack(columns: dict[str, str], parts: int, by: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Deal rows out by the ranges of ``by``: one row of blocks for each range that has any.

    Inside a range rows keep their order, so columns that repeat compress well.
    """
    at = ranges(by, parts)
    order = np.argsort(at.astype(np.uint16) if parts <= 1 << 16 else at, kind="stable")
    at = at[order]
    cuts = np.flatnonzero(np.diff(at, prepend=np.uint64(parts), append=np.uint64(parts)))
    sorted_values = {name: values[name][order].astype(kind, copy=False) for name, kind in columns.items()}
    cells = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in sorted_values.values()]
    return pa.RecordBatch.from_arrays([pa.array(at[cuts[:-1]].astype(np.int32)), *[pa.array(c, pa.binary()) for c in cells]], schema=schema(columns))


def unpack(columns: dict[str, str], table: pa.Table) -> dict[str, np.ndarray]:
    """The rows of one range, from all the blocks that were sent to it."""
    release_memory()  # of the range before
    return {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in columns.items()}


def gathered(batches: Iterator[dict[str, np.ndarray]], rows: int = 2_000_000) -> Iterator[dict[str, np.ndarray]]:
    """Join small sets of columns until they have ``rows`` rows, so that blocks aren't tiny."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(next(iter(batch.values())))
        if size >= rows:
            yield {name: np.concatenate([x[name] for x in held]) for name in batch}
            held, size = [], 0
            release_memory()
    if held:
        yield {name: np.concatenate([x[name] for x in held]) for name in held[0]}
        del held
        release_memory()


def sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins in a sorted array."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
