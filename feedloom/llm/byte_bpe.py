"""Byte-level BPE: texts to token ids and back.

A long text is encoded as a tree of halves.  Between a word and the white space after it no
token can stand, so halves cut there are joined by plain concatenation.  A stretch without
such a place (a very long word, or a long run of white space) is cut anywhere: its halves
are joined by encoding a window around the seam again, and the window grows until the tokens
at its edges fit the tokens outside.  Two tokens fit if their joint bytes encode to just
these two; a sequence in which all neighbours fit is the one encoding of its bytes, so the
tokens outside the window can't change any more.  Decoding concatenates the tokens' bytes.

Defined cases: a null text counts as empty, an empty text has no tokens, and decoding always
gives back the text's UTF-8 bytes.
"""

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedloom.llm.arrays import release_memory
from feedloom.session import read_table

#: Splits a text into the pieces that are encoded separately (published with the ranks).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"

#: Characters (of a text) or bytes (of one piece) that are encoded in one go.
LEAF = 1 << 13

#: Texts whose results are sent back together.
ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for the rank file at ``path``."""

    def __init__(self, path: str, leaf: int = LEAF):
        ranks = read_ranks(path)
        self.leaf = leaf
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.base = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = self.base._encode_single_piece
        self.pieces = regex.compile(PATTERN)
        self.seam = regex.compile(r"(?<=\S)[ \n]")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if len(text) <= self.leaf:
            return np.array(self.base.encode_ordinary(text), np.int32)
        middle = len(text) // 2
        cut = self.seam.search(text, middle) or regex.search(r"(?r)(?<=\S)[ \n]", text, endpos=middle)
        if cut:
            return np.concatenate([self.encode(text[: cut.start()]), self.encode(text[cut.start() :])])
        ids = [i for piece in self.pieces.finditer(text) for i in self.encode_piece(piece[0].encode())]
        return np.array(ids, np.int32)

    def encode_piece(self, piece: bytes) -> list[int]:
        if len(piece) <= self.leaf:
            return self.one_piece(piece)
        middle = len(piece) // 2
        return self.join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the bytes of two encoded parts of one piece."""
        size = 1
        while True:
            window = self.one_piece(self.decode(left[-size:] + right[:size]))
            if (size >= len(left) or self.fit(left[-size - 1], window[0])) and (
                size >= len(right) or self.fit(window[-1], right[size])
            ):
                return left[:-size] + window + right[size:]
            size *= 2

    def fit(self, a: int, b: int) -> bool:
        return self.one_piece(self.bytes_of[a] + self.bytes_of[b]) == [a, b]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(batches: Iterator[pa.Array], bpe: ByteBpe) -> Iterator[pa.Array]:
    """Token ids of batches of texts; a large batch comes back in parts, so that its ids aren't all held at once."""
    for texts in batches:
        for first in range(0, len(texts), ROWS):
            found = [bpe.encode(x.as_py() or "") for x in texts.slice(first, ROWS)]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))
            del found
            release_memory()


def encode(docs: DataFrame, ranks: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of ``text_col``."""
    ranks = ranks or vocabulary(RANKS)

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded(batches, ByteBpe(ranks))

    return docs.withColumn("ids", ids(text_col))


def decode(tokens: DataFrame, ranks: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the bytes of the ids in ``ids_col``."""
    ranks = ranks or vocabulary(RANKS)

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = {rank: token for token, rank in read_ranks(ranks).items()}
        for lists in batches:
            for first in range(0, len(lists), ROWS):
                part = lists.slice(first, ROWS)
                yield pa.array((b"".join(map(bytes_of.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in part), pa.binary())
                release_memory()

    return tokens.withColumn("decoded", decoded(ids_col))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the number and hash of its token ids, and the hash of the bytes they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return summarised(decode(encode(docs)))


def summarised(tokens: DataFrame) -> DataFrame:
    """The digest columns of encoded and decoded documents."""
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
