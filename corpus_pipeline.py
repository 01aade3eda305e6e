"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the input tables.  All but the last return documents with their columns as they came.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, quality
from feedloom.operators.rows import broadcast_if_small
from feedloom.session import job_dir, read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and that the quality model rates as good."""
    weights = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, weights).where("quality.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those left empty go."""
    left = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    counted = F.when(F.col("n_lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", counted).select(docs.columns)


def text_key() -> Column:
    """Tells rows that share an id, or have none, apart by their texts; rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("version"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id; one of rows with equal id and text."""
    keyed = docs.withColumn("__key", text_key())
    others = jaccard_join.similarity_components(keyed, "__key").where("__key <> component_id").select("__key").distinct()
    repeated = broadcast_if_small(keyed.groupBy("__key").count().where("count > 1").select("__key"))
    left = keyed.join(broadcast_if_small(others), "__key", "left_anti")
    once = left.join(repeated, "__key", "left_anti")
    return once.unionByName(left.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    found = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("__id"), "version").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("version"))
    return docs.join(broadcast_if_small(found), same, "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; ``text`` is what the ids decode to."""
    tokens = byte_bpe.decode(byte_bpe.encode(docs))
    return tokens.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("quality rules", drop_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
