"""Merge conversations that begin alike into a prefix tree, and say what sharing prefixes saves.

Every distinct sequence of first turns is a node; the root is the empty sequence.  Most prefixes
of a corpus belong to one conversation only, so exchanging all of them would move mostly rows
that meet nothing.  A count-min sketch tells those apart:

1. Each turn becomes two 64-bit hashes of its role and text.  A prefix's digest is the XOR of its
   turns' hashes, each mixed with its place, so one running window per conversation gives the
   digests of all its prefixes.  Equal digests (128 bits) stand for equal prefixes.
2. Every prefix is counted in two rows of cells.  A cell never holds less than the true count, so
   a prefix with a cell of one is proven to be alone.  Only one bit for each cell (one, or more)
   goes to the tasks; the cells are bounded, and a fuller sketch proves fewer prefixes alone.
3. Nodes of lone prefixes are complete where they are.  The others are grouped by digest.
4. What a node needs from the tree below it comes without walking the tree: every node is
   represented by its smallest conversation.  A conversation's own windows sum up, from its end,
   the nodes that it represents, and a node adds up its members' sums.

The sorted member ids of a node are hashed as a stream of blocks, however many there are.

Defined cases: null roles and texts are empty; turns are ordered by number, null first, and equal
numbers by their hashes; repeated rows are further turns; rows without a conversation id are left
out; without any conversation there is no node.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedloom.llm.staging import stored

#: Binary logarithm of the cells in each row of the sketch, at most (16 MB of bits a row).
SKETCH_BITS = 27
WORD = r"[^\x20\x09-\x0D]+"

#: Ids that are joined to one block of text.
BLOCK = 10_000


def prefixes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """A row for each conversation and prefix: ``conv_id, depth, a, b`` (the digest), ``pa, pb`` (that of
    the prefix without the last turn), ``n_words`` of the last turn, and whether the conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("level"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    ids = hashed.select("conv_id")
    if members is not None:
        ids = ids.union(members.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("level"), *[F.lit(None).cast(hashed.schema[c].dataType).alias(c) for c in ("turn", "x", "y")], F.lit(0).cast("long").alias("n_words"))
    in_order = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), "x", "y")
    placed = tops.unionByName(hashed).withColumn("depth", F.row_number().over(in_order) - 1)

    def digest(column: str):
        own = F.when(F.col("level") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(F.col("depth"), F.col(column)))
        return F.bit_xor(own).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    ends = F.lead("level").over(in_order).isNull()
    digests = placed.select("conv_id", "level", "turn", "x", "y", "depth", "n_words", digest("x").alias("a"), digest("y").alias("b"), ends.alias("ends"))
    return digests.select("conv_id", "depth", "a", "b", F.lag("a").over(in_order).alias("pa"), F.lag("b").over(in_order).alias("pb"), "n_words", "ends")


def shared_cells(rows: DataFrame) -> np.ndarray:
    """Two rows of bits, one for each cell of the sketch: whether its count is above one."""
    bits = min(SKETCH_BITS, max(6, (8 * rows.count()).bit_length()))
    cells = F.array(F.shiftrightunsigned("a", 64 - bits), F.shiftrightunsigned("b", 64 - bits) + F.lit(1 << bits))
    counts = rows.select(F.explode(cells).alias("cell")).groupBy("cell").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    found = counts.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sketch = np.zeros(2 << bits >> 6, np.uint64)
    sketch[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return sketch.reshape(2, -1)


def screened(rows: DataFrame) -> DataFrame:
    """``rows`` with ``alone`` (proven to belong to one conversation) and ``parent_alone``."""
    sketch = rows.sparkSession.sparkContext.broadcast(shared_cells(rows))

    @arrow_udf("boolean")
    def alone(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bits = (sketch.value.shape[1] << 6).bit_length() - 1
        for columns in batches:
            more = np.ones(len(columns[0]), bool)
            for row, digests in zip(sketch.value, columns):
                cell = digests.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)
                more &= (row[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
            yield pa.array(~more)

    # every conversation begins with the root, which is never sent to the sketch as a lone prefix
    top, below_top = F.col("depth") == 0, F.col("depth") <= 1
    return rows.select("*", (~top & alone("a", "b")).alias("alone"), (~below_top & alone("pa", "pb")).alias("parent_alone"))


def id_hashes(ends: DataFrame) -> DataFrame:
    """For each digest (``a``, ``b``) the SHA-256 of its ``conv_id``s, ascending and joined by commas.

    Ids are sorted in slices, so one digest may fill many of them; then only blocks of text meet.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, BLOCK) for k in range(0, len(batch), BLOCK)):
                a, b, ids = (part[c].to_numpy() for c in ("a", "b", "conv_id"))
                cuts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
                texts = [",".join(map(str, x.tolist())) for x in np.split(ids, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(texts, pa.string())], ["a", "b", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = row["a"], row["b"]
                if key == at:
                    state.update(b",")
                else:
                    done += [(*at, state.hexdigest())] if at else []
                    at, state = key, hashlib.sha256()
                state.update(row["ids"].encode())
            yield result(done)
        if at:
            yield result([(*at, state.hexdigest())])

    def result(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, hashes = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(hashes, pa.string())], ["a", "b", "ends_sha256"])

    order = ["a", "b", "conv_id"]
    blocks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "a long, b long, first long, ids string")
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(hashed, "a long, b long, ends_sha256 string")


def below(shared: DataFrame, lone: DataFrame) -> DataFrame:
    """``shared`` with what each conversation adds to its prefixes' nodes: ``n_children, n_leaves, saved_tokens``.

    A node is counted once, in its smallest conversation.
    """
    nodes = shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("n_words").alias("n_words"), F.count(F.lit(1)).alias("n"), F.count_if("ends").alias("n_ends")
    )
    leaf = (F.col("n_ends") == F.col("n")).cast("long")
    marks = nodes.select("conv_id", "depth", F.lit(1).alias("node"), leaf.alias("leaf"), ((F.col("n") - 1) * F.col("n_words")).alias("saved"))
    tails = lone.where("ends or not parent_alone").select("conv_id", "depth", F.lit(1).alias("node"), F.col("ends").cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"))
    rows = shared.unionByName(marks, allowMissingColumns=True).unionByName(tails, allowMissingColumns=True)
    from_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    to_here, next_turn = from_end.rangeBetween(Window.unboundedPreceding, Window.currentRow), from_end.rangeBetween(-1, -1)
    return rows.select(
        *shared.columns,
        F.coalesce(F.sum("node").over(next_turn), F.lit(0)).alias("n_children"),
        F.coalesce(F.sum("leaf").over(to_here), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum("saved").over(to_here), F.lit(0)).alias("saved_tokens"),
    ).where("a is not null")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    ``members`` may name further conversations, which have no turns.  For each node: ``conv_id`` (its smallest
    member) and ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    from here down), ``saved_tokens`` (words of turns from here down that members share, but for the first of them)
    and ``ends_sha256`` (a hash of the members that end here).
    """
    rows = stored(screened(stored(prefixes(turns, members), "prefixes")), "screened_prefixes")
    first = rows.agg(F.min("conv_id")).first()[0]
    shared, lone = rows.where("not alone"), rows.where("alone")
    nodes = stored(
        below(shared, lone).groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("depth").alias("depth"),
            F.max("pa").alias("pa"),
            F.max("pb").alias("pb"),
            F.bool_or("parent_alone").alias("parent_alone"),
            F.count(F.lit(1)).alias("n_convs"),
            *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
        ),
        "shared_nodes",
    )
    nothing = F.sha2(F.lit(""), 256)
    full = nodes.join(id_hashes(shared.where("ends")), ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    tails = lone.select(
        "conv_id", "depth", "pa", "pb", "parent_alone",
        F.lit(1).alias("n_convs"),
        (~F.col("ends")).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    result = full.drop("a", "b").unionByName(tails)
    known = F.when(F.col("depth") == 1, F.lit(first)).when(F.col("parent_alone"), F.col("conv_id"))
    asks = (F.col("depth") > 1) & ~F.col("parent_alone")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    told = result.where(~asks).withColumn("parent_conv_id", known)
    asked = result.where(asks).join(parents, ["pa", "pb"])
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return told.unionByName(asked).select(*[F.col(c).cast("long").alias(c) for c in names], "ends_sha256")
