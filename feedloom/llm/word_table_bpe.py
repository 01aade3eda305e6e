"""BPE through a table of distinct words: each word of a corpus is encoded once.

For tokenizers in which no token crosses white space.  Texts repeat few words very often, so:

1. Tasks cut their texts into chunks, split them into words, and keep each chunk as its distinct
   words (the most frequent first) and, for every position, the number of the word there.
2. The chunks' words are exchanged by hash.  Where all copies of a word meet it is encoded, once.
3. Each chunk gets the ids of its words back and joins them to the texts by position.

So what is exchanged is about one and a half bytes for each word of a text, and each word's letters
once for each chunk.  A very frequent word takes part once for each chunk, like any other.
Decoding joins every id with its piece of the vocabulary and puts a space between the pieces, as a
tokenizer without a decoder of its own does.

Defined cases: a null text counts as empty; an empty text has no tokens and decodes to an empty text;
rows that share an id, or have none, are encoded one by one; ids that the vocabulary lacks are an error.
"""

import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedloom.llm.arrays import release_memory
from feedloom.llm.byte_bpe import vocabulary
from feedloom.session import read_table

TOKENIZER = "word_bpe_49k.json"

#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK = 12 << 20

#: Bytes of text for each group of words that one task encodes; the group's words have fewer letters on average.
TOGETHER = 24 << 20

CHUNKS = "chunk long, rows array<long>, sizes array<int>, places binary, words binary"


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed: all lowest bytes, then the next ones, so that small numbers take little room."""
    planes = numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(cell: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(4, -1)
    numbers = np.empty((planes.shape[1], 4), np.uint8)
    for k in range(4):
        numbers[:, k] = planes[k]
    return numbers.view("<i4").ravel()


def packed_words(words: list[str]) -> bytes:
    return zstandard.compress("\n".join(words).encode(), 1)


def unpacked_words(cell: bytes) -> list[str]:
    return zstandard.decompress(cell).decode().split("\n")


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each chunk of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, last - first
        first = last


def word_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Chunks of texts (id, text) as distinct words and their places.

    A chunk's number depends on its texts and where they stand: a task that runs again gives the same ones.
    """
    n_chunks = 0
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        for first, n in slices(texts, size):
            words = pc.ascii_split_whitespace(texts.slice(first, n))  # may give empty words, which have no tokens
            found = words.flatten().dictionary_encode()
            at = found.indices.to_numpy()
            order = np.argsort(-np.bincount(at, minlength=len(found.dictionary)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            places = packed(rank[at])
            number = hashlib.blake2b(b"%d %d " % (TaskContext.get().partitionId(), n_chunks) + places, digest_size=8).digest()
            n_chunks += 1
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(np.frombuffer(number, "<i8")),
                "rows": pa.array([batch.column(0).slice(first, n)], pa.list_(pa.int64())),
                "sizes": pa.array([words.value_lengths()], pa.list_(pa.int32())),
                "places": pa.array([places], pa.binary()),
                "words": pa.array([packed_words(found.dictionary.take(pa.array(order)).to_pylist())], pa.binary()),
            })
            del words, found, at, order, rank, places
            release_memory()


def encoder(path: str):
    """A function that gives the token ids of each of some words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values, pa.int32()))


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of ``text_col``, for each row."""
    tokenizer = tokenizer or vocabulary(TOKENIZER)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TOGETHER
    size = CHUNK
    # exchanged once: the words and the places are both taken from here
    chunks = texts.mapInArrow(lambda batches: word_chunks(batches, size), CHUNKS).repartition("chunk")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, cell in zip(batch["chunk"].to_pylist(), batch["words"]):
                words = unpacked_words(cell.as_py())
                part = np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words)) * parts >> 32
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
                own = [order[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part[order][cuts[:-1]], pa.int64()),
                    "chunk": pa.array([chunk] * len(own), pa.int64()),
                    "steps": pa.array([packed(np.diff(x, prepend=0)) for x in own], pa.binary()),
                    "words": pa.array([packed_words([words[k] for k in x]) for x in own], pa.binary()),
                })
        release_memory()

    def encoded(table: pa.Table) -> pa.Table:
        cells = [unpacked_words(cell) for cell in table["words"].to_pylist()]
        found = pa.array([w for cell in cells for w in cell], pa.string()).dictionary_encode()
        ids_of, distinct = encoder(tokenizer), found.dictionary
        ids = pa.concat_arrays([pa.array(ids_of(distinct.slice(k, 5000).to_pylist()), pa.list_(pa.int32())) for k in range(0, len(distinct), 5000)])
        sizes, tokens, first = [], [], 0
        for cell in cells:
            own = ids.take(found.indices.slice(first, len(cell)))
            sizes.append(packed(own.value_lengths().to_numpy()))
            tokens.append(packed(own.flatten().to_numpy()))
            first += len(cell)
        del cells, found, distinct, ids
        release_memory()
        return pa.table({"chunk": table["chunk"], "steps": table["steps"], "sizes": pa.array(sizes, pa.binary()), "tokens": pa.array(tokens, pa.binary())})

    def joined(chunk: pa.Table, words: pa.Table) -> pa.Table:
        if not len(chunk) or not len(words):
            raise RuntimeError("the texts came in another order when a task read them again; store them before encoding")
        steps, sizes, tokens = ([unpacked(cell) for cell in words[c].to_pylist()] for c in ("steps", "sizes", "tokens"))
        where = np.concatenate([np.cumsum(x, dtype=np.int32) for x in steps])
        ids = lists(np.concatenate(tokens), np.concatenate(sizes)).take(pa.array(np.argsort(where)))
        found = ids.take(pa.array(unpacked(chunk["places"][0].as_py())))
        words_before = np.concatenate([[0], np.cumsum(chunk["sizes"][0].values.to_numpy())])
        ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])[words_before]
        del steps, sizes, tokens, where, ids
        release_memory()
        return pa.table({"id": chunk["rows"][0].values, "ids": pa.ListArray.from_arrays(ends.astype(np.int32), found.flatten())})

    words = chunks.mapInArrow(dealt, "part long, chunk long, steps binary, words binary")
    table = words.groupBy("part").applyInArrow(encoded, "chunk long, steps binary, sizes binary, tokens binary")
    found = chunks.groupBy("chunk").cogroup(table.groupBy("chunk")).applyInArrow(joined, "id long, ids array<int>")
    return found.withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the pieces of the ids in ``ids_col``, joined by spaces."""
    tokenizer = tokenizer or vocabulary(TOKENIZER)

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open(tokenizer, encoding="utf-8") as file:
            content = json.load(file)
        piece_of = {k: piece for piece, k in content["model"]["vocab"].items()} | {x["id"]: x["content"] for x in content["added_tokens"]}
        pieces = pa.array([piece_of.get(k) for k in range(max(piece_of) + 1)], pa.string())
        for ids in batches:
            ids = pc.fill_null(ids, []) if ids.null_count else ids
            ends = ids.offsets.to_numpy()
            found = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), pieces.take(ids.flatten()))
            yield pc.binary_join(found, " ")
            del found
            release_memory()

    return tokens.withColumn("decoded", decoded(ids_col))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the number and hash of its token ids, and the hash of the text they decode to."""
    return decode(encode(read_table(spark, tables, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
