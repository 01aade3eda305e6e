"""Tokenised corpora as Parquet files that can be read in part.

Each row is a document with its id, its number of tokens and the list of token ids, in
ascending id order over the files and inside them.  Token ids are dictionary-encoded (delta
where the dictionary grows too large), ids and counts are delta-encoded.  Row groups and
pages are small, and page indexes let a reader fetch single documents, or only the counts,
without touching the other tokens.

Defined cases: a null text counts as empty and gives the end token alone; rows without an id
come first; rows that share an id stay next to each other, ordered by a hash of their text.
"""

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from feedloom.llm.arrays import release_memory
from feedloom.llm.byte_bpe import vocabulary
from feedloom.llm.texts import blocks
from feedloom.session import job_dir, read_table, shuffle_partitions

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

#: Parquet settings: bytes in a row group and in a page, and encodings by column.
FORMAT = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 128 << 10,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

#: Words whose ids a task remembers at most.
KNOWN = 1_000_000

#: Words of letters that are one piece once they are small, and of marks after them, which are another.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"

#: Tokenizer settings that take such words apart like that.
NORMALIZER = r"""Sequence(normalizers=[NFC(), Replace(pattern=Regex("\s+"), content=" "), Lowercase()])"""
PIECES = r"""Split(pattern=Regex("'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), behavior=Removed, invert=True)"""


def strings(column: pa.Array) -> list[str]:
    """Words without spaces as a list; much faster than ``to_pylist``."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), " ")[0].as_py().split(" ") if len(column) else []


class Words:
    """Encodes texts word by word, for tokenizers in which no token crosses white space.

    A task remembers the ids of words that it has met, as 32-bit integers.  If the tokenizer
    takes letters and the marks after them apart, they are remembered separately, and new
    letters are encoded without its normalizer and pattern, which wouldn't change them.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = array("i", [end_id]).tobytes()
        self.known: dict[str, bytes] = {}
        self.letters = self.for_letters(Tokenizer.from_file(path))

    def for_letters(self, tokenizer):
        """``tokenizer`` for small letters between spaces, or none if its settings are others."""
        from tokenizers import pre_tokenizers

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        known_settings = str(tokenizer.normalizer) == NORMALIZER and PIECES in str(tokenizer.pre_tokenizer)
        if not suffix or not known_settings or not all(re.search("[^A-Za-z][A-Za-z]", x) for x in added):
            return None
        vocabulary = tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        tokenizer.normalizer = None
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        return tokenizer

    def learn(self, words: list[str]) -> None:
        """Remember the ids of any words."""
        for first in range(0, len(words), 5000):
            part = words[first : first + 5000]
            self.known.update((word, array("i", x.ids).tobytes()) for word, x in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))

    def learn_letters(self, words: list[str]) -> None:
        """Remember the ids of words of small letters, many of which are encoded as one text."""
        for first in range(0, len(words), 5000):
            part = words[first : first + 5000]
            texts = [" ".join(part[k : k + 200]) for k in range(0, len(part), 200)]
            ids = np.concatenate([np.array(x.ids, np.int32) for x in self.letters.encode_batch_fast(texts, add_special_tokens=False)])
            ends = (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
            if len(ends) != len(part):
                self.learn(part)
                continue
            data = ids.tobytes()
            self.known.update((word, data[a:b]) for word, a, b in zip(part, [0, *ends], ends))

    def table(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of these distinct words, and last the end token."""
        marks = None
        if self.letters:
            plain = pc.extract_regex(words, PLAIN)
            marks = pc.fill_null(pc.struct_field(plain, "marks"), "").dictionary_encode()
            words = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "letters")), words)
        words = words.dictionary_encode()
        distinct = strings(words.dictionary)
        if self.letters:
            is_plain = pc.match_substring_regex(words.dictionary, PLAIN).to_numpy(zero_copy_only=False).tolist()
            self.learn_letters([word for word, x in zip(distinct, is_plain) if x and word not in self.known])
        rest = strings(marks.dictionary) if marks else []
        self.learn([word for word in [*distinct, *rest] if word not in self.known])
        ids_of = [*map(self.known.__getitem__, distinct), *map(self.known.__getitem__, rest), self.end]
        before = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids_of])]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(before, np.frombuffer(b"".join(ids_of), np.int32))
        places = words.indices.to_numpy()
        if marks:
            places = np.stack([places, marks.indices.to_numpy() + len(distinct)], 1).ravel()
        ids = pieces.take(pa.array(np.append(places, len(ids_of) - 1)))
        step = 2 if marks else 1
        return pa.ListArray.from_arrays(pa.concat_arrays([ids.offsets[:-1:step], ids.offsets[-1:]]), ids.flatten())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, with the end token."""
        if len(self.known) > KNOWN:
            self.known.clear()
        words = pc.ascii_split_whitespace(texts)  # may give empty words, which have no tokens
        found = words.flatten().dictionary_encode()
        ends = np.cumsum(words.value_lengths().to_numpy())
        places = np.insert(found.indices.to_numpy(), ends, len(found.dictionary))  # the end token follows each text's last word
        ids = self.table(found.dictionary).take(pa.array(places))
        word_ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        cuts = np.concatenate([[0], word_ends[ends + np.arange(1, len(ends) + 1)]])
        return pa.ListArray.from_arrays(cuts.astype(np.int32), ids.flatten())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode the texts and write them, with ``end_id`` after each, to new files in ``folder``."""
    tokenizer = tokenizer or vocabulary(TOKENIZER)

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(tokenizer, end_id)
        for texts in batches:
            texts = pc.fill_null(texts, "")
            found = [words.encode(texts.slice(first, last - first)) for first, last, _, _ in blocks(texts)]
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *found])
            del found
            release_memory()

    (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .select("doc_id", ids.asNondeterministic()("text").alias("ids"))
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
        .write.options(**FORMAT)
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files with ``start``: the number of ids in all documents before it.

    Offsets come from the counts alone; the ids are read only if a caller selects them.
    """
    rows = spark.read.parquet(folder).select(
        "*",
        # a task's files share its number and are told apart by the end of their names
        F.struct(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"), F.col("_metadata.file_name")).alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    files = rows.groupBy("__file").agg(F.sum("n_tokens").alias("__n"))
    before = files.select("__file", (F.sum("__n").over(Window.orderBy("__file")) - F.col("__n")).alias("__before"))
    return rows.join(before, "__file")


def with_starts(rows: DataFrame) -> DataFrame:
    """Replace the file positions that ``read_token_files`` adds by ``start``."""
    in_file = Window.partitionBy("__file").orderBy("__row")
    start = F.col("__before") + F.sum("n_tokens").over(in_file) - F.col("n_tokens")
    return rows.withColumn("start", start).drop("__file", "__row", "__before")


@arrow_udf(LongType())
def ids_crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """CRC-32 of lists of ids as little-endian 32-bit integers."""
    for lists in batches:
        ends = lists.offsets.to_numpy()
        data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
        yield pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids, read the files back, and report each document's place in them."""
    folder = job_dir(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents"), folder)
    rows = read_token_files(spark, folder)
    found = rows.select("doc_id", "n_tokens", ids_crc32("ids").alias("ids_crc32"), "__file", "__row", "__before")
    return with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
