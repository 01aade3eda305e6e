"""Remove every byte that lies in a 100-byte string which also starts earlier in the corpus.

Each 100-byte string of a text has an anchor: of its 32-byte pieces the one with the least
hash.  Equal strings have equal anchors, so only texts around equal anchors need comparing:

1. Tasks find the anchors of their texts with a running minimum.  Strings next to each other
   mostly share an anchor; such a run of strings and the bytes that they cover are a context.
2. Anchors are exchanged by hash.  Those that occur once are dropped.  Of equal contexts all
   but the earliest are repeats as a whole.
3. Different contexts of one anchor can still share some of their strings.  Their bytes are
   put into a suffix array (induced sorting); suffixes next to each other with a common prefix
   of 100 bytes are equal strings, and all but the earliest are repeats.
4. An anchor with very many different contexts would make one array too large.  Its strings
   are sent again, each as a context of its own, and repeats found as in step 2.

Texts are compared as UTF-8 bytes; strings never reach over a text's end, and are judged on
the texts as they came.  "Earlier" means a smaller id, or further up in the same text.

Defined cases: a null text counts as empty; texts of under 100 bytes lose nothing.  Rows that
share an id (or have none, which comes first) are ordered by a hash of their text; equal rows
count as one text.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from feedloom.llm.arrays import ddl, gathered, pack, range_count, release_memory, sorted_runs, unpack
from feedloom.llm.staging import stored
from feedloom.llm.suffix_array import common_prefixes, inverse_powers, piece_hashes, prefix_hashes, suffix_array
from feedloom.llm.texts import STEP, blocks, mixed
from feedloom.session import read_table

LENGTH = 100
PIECE = 32

#: Contexts of one anchor that are compared in one suffix array at most.
TOGETHER = 5000

#: A run of ``strings`` 100-byte strings that begins at ``start`` in a text and shares an anchor.
CONTEXTS = {"anchor": "u8", "context": "u8", "id": "i8", "version": "i8", "start": "i8", "strings": "u1"}

NO_ID = -(1 << 63)


def string_anchors(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts of one text: anchor's hash, context's hash, start, number of strings."""
    sums, inverse = prefix_hashes(text), inverse_powers(len(text) + 1)
    at = np.arange(len(text) - PIECE + 1)
    pieces = mixed(piece_hashes(sums, inverse, at, at + PIECE))
    # the least piece of each string; the position in the low bits picks the first of equal ones
    least = (pieces & np.uint64(0xFFFFFFFF << 32)) | at.astype(np.uint64)
    width, spread = LENGTH - PIECE + 1, 1
    while spread < width:
        shift = min(spread, width - spread)
        least = np.minimum(least[:-shift], least[shift:])
        spread += shift
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = sorted_runs(anchor)
    strings = np.diff(np.append(start, len(anchor)))
    context = mixed(piece_hashes(sums, inverse, start, start + strings + LENGTH - 1))
    return pieces[anchor[start]], context, start, strings


def text_contexts(text: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """``string_anchors`` of a text of any length, part by part."""
    for first in range(0, len(text) - LENGTH + 1, STEP):
        anchor, context, start, strings = string_anchors(text[first : first + STEP + LENGTH - 1])
        yield {"anchor": anchor, "context": context, "start": start + first, "strings": strings}


def string_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of each 100-byte string of a piece of text."""
    at = np.arange(len(text) - LENGTH + 1)
    return mixed(piece_hashes(prefix_hashes(text), inverse_powers(len(text) + 1), at, at + LENGTH))


def earlier(x: dict[str, np.ndarray]) -> np.ndarray:
    """Order by anchor, context and place in the corpus."""
    return np.lexsort((x["start"], x["version"], x["id"], x["context"], x["anchor"]))


def compare(table: pa.Table) -> pa.Table:
    """Contexts of repeated anchors: ``kind`` 0 is a repeat, 1 the earliest of several different
    contexts of an anchor, 2 the same of an anchor with too many of them for one suffix array."""
    x = unpack(CONTEXTS, table)
    order = np.argsort(x["anchor"])
    runs = sorted_runs(x["anchor"][order])
    length = np.diff(np.append(runs, len(order)))
    order = order[np.repeat(length > 1, length)]
    x = {name: values[order] for name, values in x.items()}
    order = earlier(x)
    x = {name: values[order] for name, values in x.items()}
    new_anchor = np.ones(len(order), bool)
    new_anchor[1:] = x["anchor"][1:] != x["anchor"][:-1]
    first = new_anchor.copy()
    first[1:] |= x["context"][1:] != x["context"][:-1]
    same_row = np.zeros(len(order), bool)
    same_row[1:] = ~first[1:] & (x["id"][1:] == x["id"][:-1]) & (x["version"][1:] == x["version"][:-1]) & (x["start"][1:] == x["start"][:-1])
    group = np.cumsum(new_anchor) - 1
    contexts = np.bincount(group[first], minlength=group[-1] + 1 if len(group) else 0)[group]
    # a copy of the earliest row stands for the same place in the corpus, so it is no repeat
    head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    same_as_first = same_row & (x["id"] == x["id"][head]) & (x["version"] == x["version"][head]) & (x["start"] == x["start"][head])
    kind = np.where(first, np.where(contexts > TOGETHER, 2, 1), 0)
    keep = (~first | (contexts > 1)) & ~same_as_first
    release_memory()
    return pa.table({
        "anchor": x["anchor"].view(np.int64)[keep], "id": x["id"][keep], "version": x["version"][keep],
        "start": x["start"][keep], "strings": x["strings"][keep].astype(np.int32), "kind": kind[keep].astype(np.int32),
    })


FOUND = "anchor long, id long, version long, start long, strings int, kind int"


def send(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of the contexts of ``docs`` (id, version, text)."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                ids, versions = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
                for first, _, data, offsets in blocks(batch.column(2)):
                    for k in np.flatnonzero(np.diff(offsets) >= LENGTH):
                        for x in text_contexts(data[offsets[k] : offsets[k + 1]]):
                            n = len(x["start"])
                            yield x | {"id": np.full(n, ids[first + k]), "version": np.full(n, versions[first + k])}

        for x in gathered(found(), 300_000):
            # anchors are the least of many hashes, so most of them lie in the lowest ranges; mixed again they fill all
            yield pack(CONTEXTS, parts, mixed(x["anchor"]), **x)
            release_memory()

    return docs.mapInArrow(contexts, ddl(CONTEXTS))


def compared_strings(rows: pa.Table) -> pa.Table:
    """Repeats among the strings of different contexts, by a suffix array of their bytes."""
    rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("version", "ascending"), ("start", "ascending")]))
    pieces = rows["bytes"].to_pylist()
    # 0xFF is in no UTF-8 text, so no common prefix goes on over it
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff\x00", np.uint8)
    begins = np.cumsum([0] + [len(x) + 1 for x in pieces])[:-1]
    order = suffix_array(text)
    equal = common_prefixes(text, order, LENGTH)[order] >= LENGTH
    strings = rows["strings"].to_numpy()
    owner = np.repeat(np.arange(len(pieces)), strings)
    at = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    is_string = np.zeros(len(text), bool)
    is_string[at] = True
    run = np.cumsum(~equal)
    order, run = order[is_string[order]], run[is_string[order]]
    by_place = np.lexsort((order, run))  # places in the array ascend as those in the corpus do
    order, run = order[by_place], run[by_place]
    repeat = np.zeros(len(text), bool)
    repeat[order[1:][run[1:] == run[:-1]]] = True
    hit = np.flatnonzero(repeat[at])
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) > 1) | (owner[hit][1:] != owner[hit][:-1])
    first = np.flatnonzero(new)
    source = rows.take(pa.array(owner[hit][first]))
    offset = at[hit][first] - begins[owner[hit][first]]
    return pa.table({
        "id": source["id"], "version": source["version"], "start": source["start"].to_numpy() + offset,
        "strings": pa.array(np.diff(np.append(first, len(hit))).astype(np.int32)),
    })


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Repeats in ``docs`` (id, version, text) as ``(id, version, start, strings)``, partly overlapping."""
    parts = range_count(docs)
    found = stored(send(docs, parts).groupBy("part").applyInArrow(compare, FOUND), "byte_contexts")
    whole = found.where("kind = 0").select("id", "version", "start", "strings")
    cut = F.struct("anchor", "start", "strings", "kind")
    asked = found.where("kind > 0").groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list(cut).alias("cuts"))

    @arrow_udf("array<binary>")
    def pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            out = []
            for text, places in zip(texts, cuts):
                raw = (text.as_py() or "").encode()
                out.append([raw[c["start"] : c["start"] + c["strings"] + LENGTH - 1] for c in places.as_py()])
            yield pa.array(out, pa.list_(pa.binary()))

    open_contexts = stored(
        docs.join(asked, F.expr("id = _id and version = _version"))
        .dropDuplicates(["id", "version"])
        .select("id", "version", F.explode(F.arrays_zip("cuts", pieces("text", "cuts").alias("bytes"))).alias("x"))
        .select("id", "version", "x.cuts.*", F.col("x.bytes").alias("bytes")),
        "open_contexts",
    )
    spans = "id long, version long, start long, strings int"
    shared = open_contexts.where("kind = 1").withColumn("shard", F.pmod("anchor", F.lit(16 * parts)))
    inside = shared.groupBy("shard").applyInArrow(compared_strings, spans)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for row in batch.to_pylist():
                    hashes = string_hashes(np.frombuffer(row["bytes"], np.uint8))
                    n = len(hashes)
                    yield {"anchor": hashes, "context": hashes, "start": row["start"] + np.arange(n), "strings": np.ones(n, np.uint8), "id": np.full(n, row["id"]), "version": np.full(n, row["version"])}

        for x in gathered(found(), 300_000):
            yield pack(CONTEXTS, parts, x["anchor"], **x)
            release_memory()

    crowded = open_contexts.where("kind = 2").mapInArrow(single, ddl(CONTEXTS)).groupBy("part").applyInArrow(compare, FOUND)
    return whole.unionByName(inside).unionByName(crowded.select("id", "version", "start", "strings"))


KEPT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


@arrow_udf(from_arrow_type(KEPT))
def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A text's bytes without those that its repeats cover."""
    for texts, repeats in batches:
        out = []
        for text, spans in zip(texts, repeats):
            raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            if spans.is_valid:
                start, strings = spans.values.field("start").to_numpy(), spans.values.field("strings").to_numpy()
                np.add.at(change, start, 1)
                np.add.at(change, start + strings + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": runs, "kept": raw[~gone].tobytes()})
        yield pa.array(out, KEPT)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``."""
    rows = docs.select(
        F.col(id_col).alias("given"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text_col).alias("version"),
        F.col(text_col).alias("text"),
    )
    spans = (
        repeated_spans(rows.select("id", "version", "text"))
        .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    )
    joined = rows.join(spans, F.expr("id = _id and version = _version"), "left")
    return joined.select(F.col("given").alias(id_col), without_spans("text", "spans").alias("x")).select(id_col, "x.*")


def deduplicated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of what is left."""
    found = remove_repeated_bytes(read_table(spark, tables, "documents"))
    return found.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")
