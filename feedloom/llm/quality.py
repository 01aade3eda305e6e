"""Reject low-quality texts by a linear model of hashed word and character n-grams.

The model is a logistic regression on the shares of hashed n-grams in a text, fitted on a
sample of labelled rows whose size is a parameter, and calibrated (Platt) on a part of the
sample that the fit does not see.  Texts are scored in Arrow batches.

Defined cases: a null text counts as empty; a text without words has no n-grams, gets the
model's bias as its score and always fails the base rules.  Rows without a label, or whose
text is missing, are not learned from.  With fewer than two classes among the labels every
text gets the share of good rows (1 if there are none) as its probability.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from feedloom.llm.arrays import release_memory
from feedloom.llm.texts import STEP, blocks, sums, windows, word_hashes
from feedloom.session import read_table

BITS = 15
#: Labelled rows that the model is fitted on at most.
SAMPLE = 2000
#: Texts with a lower calibrated probability of being good are rejected.
THRESHOLD = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = pa.struct([(c, pa.int64()) for c in COUNTS] + [("margin", pa.float64())])
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def ngram_bins(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of texts by family: their bins, and each text's bounds in them.

    The families are runs of three and of five bytes, words, and pairs of words; each has
    its own range of ``2**BITS`` bins.
    """
    out = []
    hashes, bounds = word_hashes(data, offsets)
    for n in (1, 2):
        found, ends = windows(hashes, bounds, n)
        out.append(((found >> np.uint64(64 - BITS)).astype(np.int32), ends))
    wide = data.astype(np.uint32)
    for n in (3, 5):
        size = max(len(data) - n + 1, 0)
        rolled = np.zeros(size, np.uint32)
        for k in range(n):
            rolled = (rolled + wide[k : k + size] + np.uint32(1)) * np.uint32(0x9E3779B1)
            rolled ^= rolled >> np.uint32(15)
        # n-grams that reach over a text's end belong to no text
        inside = np.ones(size, bool)
        for end in offsets[1:-1]:
            inside[max(end - n + 1, 0) : end] = False
        counts = np.concatenate([[0], np.cumsum(inside)])
        out.append(((rolled[inside] >> np.uint32(32 - BITS)).astype(np.int32), counts[np.minimum(offsets, size)]))
    return [(bins + (k << BITS), ends) for k, (bins, ends) in enumerate(out)]


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in that text."""
    found, ends = windows(hashes, bounds, 3)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    order = np.lexsort((found, texts))
    same = (found[order][1:] == found[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    again = np.zeros(len(found), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = (np.arange(len(found)) - ends[texts] + bounds[texts])[again]
    covered = np.zeros(len(hashes), np.int64)
    for k in range(3):
        covered[first + k] = 1
    return sums(covered, bounds)


def features(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """The columns of FEATURES for each text."""
    out = []
    for _, _, data, offsets in blocks(texts, STEP):
        hashes, bounds = word_hashes(data, offsets, fold=False)
        in_words = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
        margin = np.full(len(offsets) - 1, weights[-1])
        for bins, ends in ngram_bins(data, offsets):
            margin += sums(weights[bins], ends) / np.maximum(np.diff(ends), 1)
        raw = data.tobytes()
        repeats = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            lines = [x for x in raw[a:b].split(b"\n") if x.strip()]
            repeats.append(len(lines) - len(set(lines)))
        out.append(
            pa.table(
                {
                    "n_words": np.diff(bounds),
                    "word_chars": sums(in_words & ((data & 0xC0) != 0x80), offsets),
                    "n_symbols": sums(SYMBOLS[data], offsets),
                    "n_dup_lines": pa.array(repeats, pa.int64()),
                    "n_repeat_words": repeated_words(hashes, bounds),
                    "margin": margin,
                }
            )
        )
    if not out:
        return pa.array([], FEATURES)
    return pa.concat_tables(out).combine_chunks().to_struct_array().combine_chunks()


def _shares(texts: pa.Array) -> pa.Array:
    """Each text's n-grams as a sparse row: bins, and their share among the n-grams of their family."""
    bins, shares = [], []
    for _, _, data, offsets in blocks(texts, STEP):
        families = ngram_bins(data, offsets)
        for row in range(len(offsets) - 1):
            own = [np.unique(b[ends[row] : ends[row + 1]], return_counts=True) for b, ends in families]
            bins.append(np.concatenate([b for b, _ in own]))
            shares.append(np.concatenate([n / max(n.sum(), 1) for _, n in own]))
    return pa.StructArray.from_arrays([pa.array(bins, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["bins", "shares"])


#: Sample rows whose n-grams the fit handles at once; bounds its temporary arrays.
ROWS = 100


def fit(rows: pa.Table, rounds: int = 100) -> np.ndarray:
    """Weights of the calibrated model (the last entry is the bias) from rows of good, bins, shares."""
    weights = np.zeros((4 << BITS) + 1)
    good = rows["good"].to_numpy().astype(np.float64)
    if len(set(good)) < 2:
        weights[-1] = 20 if not len(good) or good[0] else -20
        return weights
    held = np.arange(len(good)) % 5 == 0
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held[:] = False
    parts, scale = [], np.zeros(len(weights))
    for first in range(0, len(good), ROWS):
        part = rows.slice(first, ROWS).combine_chunks()
        lists = part["bins"].combine_chunks()
        bins, values = lists.flatten().to_numpy(), part["shares"].combine_chunks().flatten().to_numpy()
        parts.append((slice(first, first + len(part)), lists.value_lengths().to_numpy(), bins, values))
        scale += np.bincount(bins, values.astype(np.float64) ** 2, len(weights))
    scale = np.sqrt(scale / len(good)) + 1e-4
    weight = np.where(good == 1, 0.5 / good.sum(), 0.5 / (len(good) - good.sum())) * ~held

    def pass_over(w: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Margins of all rows, and the slopes of the class-balanced loss by weight and by bias."""
        margin, slope, total = np.zeros(len(good)), np.zeros(len(w)), 0.0
        scaled = w / scale
        for own, sizes, bins, values in parts:
            row = np.repeat(np.arange(len(sizes)), sizes)
            margin[own] = np.bincount(row, values * scaled[bins], len(sizes)) + bias
            error = (1 / (1 + np.exp(-np.clip(margin[own], -30, 30))) - good[own]) * weight[own]
            slope += np.bincount(bins, values * error[row], len(w))
            total += error.sum()
        return margin, slope / scale, total

    w, speed, size2, bias = np.zeros(len(weights)), np.zeros(len(weights)), np.zeros(len(weights)), 0.0
    for k in range(1, rounds + 1):  # Adam
        _, slope, total = pass_over(w, bias)
        slope += 1e-5 * w
        speed, size2 = 0.9 * speed + 0.1 * slope, 0.99 * size2 + 0.01 * slope**2
        w -= 0.01 * (speed / (1 - 0.9**k)) / (np.sqrt(size2 / (1 - 0.99**k)) + 1e-8)
        bias -= 0.1 * total
    margin, _, _ = pass_over(w, bias)
    test = held if held.any() else np.ones(len(good), bool)
    a, b = platt(margin[test], good[test])
    weights[:] = a * w / scale
    weights[-1] = a * bias + b
    return weights


def platt(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log-odds; Platt's smoothed targets keep them finite."""
    n = good.sum()
    target = np.where(good == 1, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    spread = margin.std() or 1.0
    x = np.stack([margin / spread, np.ones(len(margin))], 1)
    ab = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        ab -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * ab)
    return ab[0] / spread, ab[1]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit the model on at most ``sample`` labelled rows, picked by a hash of their ids."""

    @arrow_udf("struct<bins: array<int>, shares: array<float>>")
    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _shares(texts)
            release_memory()

    picked = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", (F.col("quality") > 0).cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(sample)
    )
    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .repartition(8)
        .select("doc_id", "good", shares("text").alias("x"))
        .select("doc_id", "good", "x.*")
        .toArrow()
    )
    rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("good", "ascending")]))
    weights = fit(rows)
    del rows
    release_memory()
    return weights


def score(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``quality``: the base counts, ``base_failed``, ``p_good`` and ``kept``."""

    @arrow_udf(from_arrow_type(FEATURES))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield features(texts, weights)
            release_memory()

    q = docs.withColumn("quality", measured.asNondeterministic()("text"))
    failed = (F.col("quality.n_words") < 50) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))
    p_good = 1 / (1 + F.exp(-F.col("quality.margin")))
    return q.withColumn(
        "quality",
        F.struct(
            *[F.col(f"quality.{c}") for c in COUNTS],
            failed.alias("base_failed"),
            (~failed & (p_good >= threshold)).alias("kept"),
            p_good.alias("p_good"),
        ),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The base counts of every document, its probability of being good, and whether it is kept."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    weights = train(docs, read_table(spark, tables, "labels"))
    return score(docs, weights).select("doc_id", "quality.*")
