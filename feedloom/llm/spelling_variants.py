"""Group spelling variants: words of a corpus that differ by one letter, and the form they vary.

Comparing all words with each other would be quadratic, and a join over all edits of all words
would send a thousand rows for each word.  Here every word's edits are made in memory and looked
up in Bloom filters first:

1. Words are counted in Spark; the vocabulary is what is long and frequent enough.
2. Each word sets four bits in one 64-bit block of the filter for words of its length.  Blocks
   are merged by a bitwise OR in Spark.  All filters together take at most ``FILTER_BYTES``,
   so they can be broadcast however large the vocabulary is; a fuller filter lets more false
   candidates through and loses none.
3. Tasks hash the edits of their words without spelling them out: a hash is a sum over the
   letters, so one changed or missing letter changes it by one term.  Only one side of a pair is
   made (a letter deleted, or replaced by a greater one), the other follows by symmetry.
4. Candidates found in a filter are spelled out and joined with the vocabulary, which removes
   the false ones.  What is left are all pairs of near words, with no pair lost.

A word's form is its most frequent near word (the first in code-point order among equals), if
that is frequent enough in comparison.  Forms of forms are followed to the last one, the root.

Defined cases: null texts and null words have no words to count; an empty vocabulary gives no
rows; repeated rows count as further occurrences.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedloom.llm.staging import stored
from feedloom.llm.texts import BASE, mixed, powers

#: Runs of Latin letters, those of U+00C0 to U+00FF included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Code points and occurrences that a word must have to be in the vocabulary.
MIN_LENGTH, MIN_COUNT = 6, 5

#: How many times as frequent as a word its form must be.
RATIO = 5

#: Bytes of all filters together, at most; 4 bytes for a word as long as that fits.
FILTER_BYTES = 64 << 20

#: Words of this length or longer share one filter.
LONGEST = 64

#: Hashes that a task holds at once.
SLAB = 1 << 18

INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def letter_runs(text: Column) -> Column:
    """The runs of letters in a text, each followed by a space but the last, with A-Z (only) in lower case."""
    return F.translate(F.array_join(F.regexp_extract_all(text, F.lit(f"({LETTERS})"), 1), " "), CAPITALS, SMALL_LETTERS)


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for the long and frequent ones among ``words`` (a row for each occurrence)."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of equally long words, and their code points as a matrix."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = max(1, SLAB // max(int(size), 1))
        for first in range(0, len(at), rows):
            own = at[first : first + rows]
            letters = np.frombuffer("".join([words[k] for k in own]).encode("utf-32-le"), np.uint32)
            yield own, letters.reshape(len(own), size)


def terms(letters: np.ndarray) -> np.ndarray:
    """What each letter adds to its word's hash."""
    return mixed(letters.astype(np.uint64) + np.uint64(1)) * powers(letters.shape[1])


def place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter in which each word sets its bits, and those bits."""
    hashes = mixed(hashes)
    bits = np.zeros(hashes.shape, np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """For each length of word a filter with all words of that length."""
    length = F.least(F.char_length("word"), F.lit(LONGEST))
    counts = {row["length"]: row["count"] for row in words.groupBy(length.alias("length")).count().collect()}  # at most LONGEST rows
    share = min(0.5, FILTER_BYTES / 8 / max(1, sum(counts.values())))
    sizes = {size: max(1, int(n * share)) for size, n in counts.items()}

    @arrow_udf("struct<block: long, bits: long>")
    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = np.zeros((2, len(column)), np.int64)
            for at, letters in by_length(column.to_pylist()):
                block, bits = place(terms(letters).sum(1), sizes[min(letters.shape[1], LONGEST)])
                found[0, at], found[1, at] = block.view(np.int64), bits.view(np.int64)
            yield pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["block", "bits"])

    merged = words.select(length.alias("length"), placed("word").alias("x")).groupBy("length", "x.block").agg(F.bit_or("x.bits").alias("bits")).toArrow()
    filters = {size: np.zeros(n, np.uint64) for size, n in sizes.items()}
    lengths, blocks, bits = (merged[c].to_numpy() for c in ("length", "block", "bits"))
    for size, blocks_of in filters.items():
        own = lengths == size
        blocks_of[blocks[own]] = bits[own].view(np.uint64)
    return filters


def positives(words: list[str], filters: dict[int, np.ndarray], alphabet: np.ndarray) -> tuple[list[int], list[str]]:
    """Edits of ``words`` that a filter may hold: which word, and the edited word."""

    def hits(hashes: np.ndarray, size: int) -> np.ndarray:
        known = filters.get(min(size, LONGEST))
        if known is None:
            return np.zeros(hashes.shape, bool)
        block, bits = place(hashes, len(known))
        return known[block] & bits == bits

    source, edited = [], []
    for at, letters in by_length(words):
        size = letters.shape[1]
        own = terms(letters)
        upto = np.cumsum(own, 1, dtype=np.uint64)
        whole = upto[:, -1:]
        shorter = upto - own + (whole - upto) * INVERSE
        again = np.zeros(letters.shape, bool)  # of two equal letters in a row only the first is deleted
        again[:, 1:] = letters[:, 1:] == letters[:, :-1]
        for row, k in zip(*np.nonzero(hits(shorter, size - 1) & ~again)):
            word = words[at[row]]
            source.append(int(at[row]))
            edited.append(word[:k] + word[k + 1 :])
        rest, step = whole - own, powers(size)
        for letter in alphabet:
            other = rest + mixed(np.array([letter + 1], np.uint64)) * step
            for row, k in zip(*np.nonzero((letters < letter) & hits(other, size))):
                word = words[at[row]]
                source.append(int(at[row]))
                edited.append(word[:k] + chr(letter) + word[k + 1 :])
    return source, edited


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one letter, in both directions: ``word, n, near, near_n``."""
    context = words.sparkSession.sparkContext
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct()
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters.collect()), np.int64)  # the characters in use
    filters = context.broadcast(build_filters(words))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 5000):
                part = batch.slice(first, 5000)
                source, edited = positives(part["word"].to_pylist(), filters.value, alphabet)
                source = pa.array(source, pa.int64())
                yield pa.RecordBatch.from_arrays([part["word"].take(source), part["n"].take(source), pa.array(edited, pa.string())], ["word", "n", "near"])

    tried = words.mapInArrow(candidates, "word string, n long, near string")
    found = tried.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pairs = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(pairs))


def with_roots(forms: DataFrame, highest: int, ratio: int) -> DataFrame:
    """Follow the forms of ``forms`` (``word``, ``form``) to the last: ``word, root``.

    Counts grow by ``ratio`` with every step, so the number of steps is bounded by the highest
    count; each round doubles the steps that are taken.
    """
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log(max(highest, 1), ratio)
    for _ in range(max(0, math.ceil(math.log2(max(steps, 1))))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return links


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """For each frequent word among ``words`` (column ``word``, a row for each occurrence) its form and root.

    Returns ``word, form, root, n, n_near, form_n``: the count, the number of near words, and the form's count.
    """
    known = stored(vocabulary(words, min_length, min_count), "spelling_vocabulary")
    near = near_words(known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        known.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = with_roots(forms, known.agg(F.max("n")).first()[0] or 1, ratio)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
