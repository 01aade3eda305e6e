"""Find benchmark items inside documents.

Runs of a document's words that are as long as an item, and where it could stand because
they share a five-word shingle with it, are windows.  Windows and items get 64-bit SimHash
fingerprints of their words.  The bits are dealt into eight blocks: if two fingerprints
differ in at most RADIUS (23) bits, then in some block they differ in two bits at most, so
items are listed under each block's value and its neighbours by up to two bits, and an equi-join finds
every pair within the radius.  Each pair is then measured exactly, by the weighted Jaccard
similarity of its five-word shingles (a shingle weighs as often as it occurs).

Words are runs of letters and digits in small letters, so marks and line ends don't matter.

Defined cases: null or empty texts match nothing, nor do items of fewer than five words.
Equal items are each reported.  Rows that share an id (or have none) are told apart by their
texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.staging import stored
from feedloom.operators.rows import broadcast_if_small
from feedloom.session import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 23
BLOCKS = 8


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column, step: int = 1) -> Column:
    """Hash of each five consecutive words, in order; of every ``step``-th such run only."""
    return F.when(
        F.size(words) >= SHINGLE,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE, F.lit(step)),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]),
        ),
    ).otherwise(F.array().cast("array<long>"))


def weighted_set(ordered: Column) -> Column:
    """A set that holds each repeat of a shingle, given in order, as an element of its own."""
    return F.transform(ordered, lambda x, i: F.xxhash64(x, i + 1 - F.array_position(ordered, x)))


def fingerprinted(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with the 64-bit ``fingerprint`` and the shingle ``elements`` of each run of ``words``.

    A bit of the fingerprint is what most of the words' hashes have there.
    """
    hashes = runs.select(*keys, F.explode("words").alias("word")).select(*keys, F.xxhash64("word").alias("h"))
    bits = hashes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.getbit("h", F.lit(b)).cast("int")).alias(f"b{b}") for b in range(64)]
    )
    fingerprint = F.lit(0).cast("long")
    for b in range(64):
        one = F.shiftleft(F.lit(1).cast("long"), b)
        fingerprint = fingerprint.bitwiseOR(F.when(2 * F.col(f"b{b}") > F.col("n"), one).otherwise(F.lit(0).cast("long")))
    elements = runs.select(*keys, F.array_sort(shingles(F.col("words"))).alias("ordered"))
    return bits.select(*keys, fingerprint.alias("fingerprint")).join(
        elements.select(*keys, weighted_set(F.col("ordered")).alias("elements")), keys
    )


def block_values(fingerprint: Column) -> Column:
    """Number and value of each block of a fingerprint, as one integer."""
    return F.array(*[F.shiftrightunsigned(fingerprint, 8 * b).bitwiseAND(F.lit(255)) + 256 * b for b in range(BLOCKS)])


def neighbours(value: Column) -> Column:
    """A block's value and those that differ from it in one bit or two."""
    return F.array(*[value.bitwiseXOR(F.lit(1 << a | 1 << b)) for a in range(8) for b in range(a + 1)], value)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row for each document and item in it: id, ``version`` (a hash of the text), ``item_id``,
    ``first_word``, ``n_words`` and ``similarity`` of the best window."""
    known = (
        items.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words"))
        .where(F.size("words") >= SHINGLE)
        .select("item_id", F.size("words").alias("n_words"), "words", shingles(F.col("words")).alias("hashes"))
    )
    places = known.select("n_words", F.posexplode("hashes").alias("k", "hash")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    # A window as similar as asked shares eight ninths of its shingles with the item, so of every
    # fourth shingle (or closer, if an item is short) it shares one at least.
    shortest = known.agg(F.min("n_words")).first()[0] or SHINGLE
    step = max(1, min(4, (shortest - SHINGLE + 1) // 2)) if similarity >= SIMILARITY else 1
    words = words_of(F.col("text"))
    windows = (
        texts.select("id", "version", words.alias("words"))
        .select("id", "version", F.size("words").alias("n"), F.posexplode(shingles(F.col("words"), step)).alias("i", "hash"))
        .select("id", "version", "n", (F.col("i") * step).alias("i"), "hash")
        .join(broadcast_if_small(places), "hash")
        .select("id", "version", "n_words", F.greatest(F.lit(0), F.least(F.expr("i - k"), F.expr("n - n_words"))).alias("first_word"))
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("first_word", "n_words")).alias("windows"))
    )
    content = [F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2")]
    placed = stored(
        windows.join(texts.withColumnsRenamed({"id": "_id", "version": "_version"}), F.expr("id <=> _id and version = _version"))
        .dropDuplicates(["id", "version"])
        .select("id", "version", "windows", words.alias("words"))
        .select("id", "version", "words", F.explode("windows").alias("w"))
        .select("id", "version", "w.*", F.slice("words", F.col("w.first_word") + 1, F.col("w.n_words")).alias("words"))
        .select("*", *content),
        "windows",
    )
    # a passage that very many documents share is measured once; fingerprints are costly, so they are stored
    distinct = placed.groupBy("h1", "h2", "n_words").agg(F.first("words").alias("words"))
    marked = stored(fingerprinted(distinct, ["h1", "h2", "n_words"]), "window_fingerprints")
    numbered = known.select("item_id", "n_words", F.xxhash64("words").alias("item"), "words").distinct()
    marked_items = stored(
        fingerprinted(numbered.dropDuplicates(["item"]), ["item"]).join(numbered.drop("words"), "item"), "item_fingerprints"
    )
    listed = marked_items.select(
        "item_id",
        "n_words",
        F.col("fingerprint").alias("item_fingerprint"),
        F.col("elements").alias("item_elements"),
        F.explode(F.flatten(F.transform(block_values(F.col("fingerprint")), neighbours))).alias("block"),
    )
    shared = F.size(F.array_intersect("elements", "item_elements"))
    matches = (
        marked.withColumn("block", F.explode(block_values(F.col("fingerprint"))))
        .join(broadcast_if_small(listed), ["n_words", "block"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .withColumn("similarity", shared / (F.size("elements") + F.size("item_elements") - shared))
        .where(F.col("similarity") >= similarity)
        .select("h1", "h2", "n_words", "item_id", "similarity")
        .distinct()
    )
    return (
        placed.drop("words")
        .join(matches, ["h1", "h2", "n_words"])
        .groupBy("id", "version", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("earliest"), "n_words")).alias("best"))
        .select(
            F.col("id").alias(id_col),
            "version",
            "item_id",
            (-F.col("best.earliest")).alias("first_word"),
            "best.n_words",
            "best.similarity",
        )
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it."""
    found = find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.drop("version")
