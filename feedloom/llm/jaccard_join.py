"""Exact similarity join of texts by the Jaccard similarity of their five-word shingles.

Shingles are dealt into segments by hash.  Two sets that are similar enough differ in few
shingles, so they agree on all but a bounded number of segments.  The steps:

1. Texts with equal shingle sets become one set, whatever their number.
2. Sets are grouped into bands by size, so that partners lie in one band or in neighbouring
   ones.  Each set is cut into segments for its own band and for the one below.
3. Segments are exchanged by hash and those that no other set has are dropped.  A set that
   keeps too few segments to have any partner is dropped with them, which frees passages that
   very many texts share from being compared for their own sake.
4. The remaining sets spend what they may differ in where it is cheapest: each lists as many
   of its rarest segments as guarantee a match with every partner.  A set with fewer segments
   than that, which only happens to small ones, also lists its segments with one shingle
   deleted, each of which covers one more difference.  Near copies list hundreds of the same
   segments, so one is kept of all that the same sets list.
5. Sets that share a listed segment are compared exactly, in rounds.  In each round every
   member is compared only with one member of the segment, and links join components;
   members of one component are never compared again.  In the last round all sets of different
   components that share a listed segment are compared, each two in one segment if they share many.

Defined cases: a null text, or one without words, has no shingles and no partner; a text of
one to four words has its whole sequence as its only shingle.  Rows that share an id are one
node if their texts are equal, and linked like any others if not.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from feedloom.llm.arrays import ddl, gathered, pack, range_count, sorted_runs, unpack
from feedloom.llm.components import components
from feedloom.llm.staging import stored
from feedloom.llm.texts import BASE, blocks, mixed, windows, word_hashes
from feedloom.operators.rows import broadcast_if_small
from feedloom.session import read_table

SHINGLE = 5

#: Sizes at which bands begin.  Sets with a similarity of 0.8 differ in size by a quarter at
#: most, so with this ratio partners are in the same band or in neighbouring ones.
BANDS = 1.25 ** np.arange(160)

#: A segment of a set: its hash, the set, and in ``mark`` how many of the set's shared segments
#: need not be listed (times 4), 2 for the band below, 1 for a deletion or a single shingle.
SEGMENTS = {"segment": "u8", "node": "u8", "mark": "u4"}
SHARED = {**SEGMENTS, "sets": "u4"}

#: Bytes of text whose segments one task works on; they take several times as much memory.
SEGMENT_RANGE = 4 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the texts' bounds in them."""
    words, bounds = word_hashes(data, offsets)
    hashes, ends = windows(words, bounds, SHINGLE)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    few = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE))
    whole = np.zeros(len(few), np.uint64)
    for k in range(SHINGLE - 1):
        has = bounds[few] + k < bounds[few + 1]
        whole[has] = whole[has] * BASE + words[bounds[few[has]] + k] + np.uint64(1)
    hashes, texts = np.concatenate([hashes, mixed(whole)]), np.concatenate([texts, few])
    order = np.argsort(hashes)
    order = order[np.argsort(texts[order], kind="stable")]
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(bounds)))


def node_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + BASE))])
    return mixed((total[bounds[1:]] - total[bounds[:-1]]) * BASE + np.diff(bounds).astype(np.uint64))


def segments(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The segments of each set for its own band, and for the band below."""
    sizes, nodes = np.diff(bounds), node_ids(hashes, bounds)
    band = np.searchsorted(BANDS, sizes, "right") - 1
    for below in (0, 1):
        level = band - below
        largest = sizes * 5 // 4 if not below else np.minimum(sizes, BANDS[np.maximum(band, 0)].astype(np.int64))
        differ = (sizes + largest) // 9
        used = np.flatnonzero((sizes > 0) & (level >= 0) & (differ > 0))
        if not len(used):
            continue
        counts = sizes[used]
        own = np.repeat(np.arange(len(used)), counts)
        x = hashes[np.arange(len(own)) + np.repeat(bounds[used] - np.cumsum(counts) + counts, counts)]
        cut = (np.ceil(0.3 * BANDS[level[used] + 1]) + 2).astype(np.uint64)
        place = ((x >> np.uint64(32)) * cut[own]) >> np.uint64(32)
        value = mixed(x)
        new = np.ones(len(x), bool)
        new[1:] = (place[1:] != place[:-1]) | (own[1:] != own[:-1])
        first = np.flatnonzero(new)
        salt = (level[used].astype(np.uint64)[own[first]] << np.uint64(32)) + place[first] + np.uint64(1)
        total = np.add.reduceat(value, first)
        number = np.bincount(own[first], minlength=len(used))
        spare = np.maximum(number - differ[used] - 1, 0)
        mark = (4 * spare + 2 * below).astype(np.uint32)
        yield {"segment": mixed(total + salt * BASE), "node": nodes[used][own[first]], "mark": mark[own[first]]}
        short = number <= differ[used]
        if short.any():
            run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
            many = np.diff(np.append(first, len(x)))[run] > 1
            cover = np.bincount(own[first], 1 + (np.diff(np.append(first, len(x))) > 1), len(used))
            deleted = short[own] & many
            single = (cover <= differ[used])[own]
            yield {
                "segment": np.concatenate([mixed(total[run] - value + salt[run] * BASE)[deleted], mixed(value ^ BASE)[single]]),
                "node": nodes[used][np.concatenate([own[deleted], own[single]])],
                "mark": np.full(deleted.sum() + single.sum(), 1 + 2 * below, np.uint32),
            }
            # a full segment must also meet the deletions of a set that has one shingle more there
            full = short[own[first]]
            yield {"segment": mixed(total + salt * BASE)[full], "node": nodes[used][own[first]][full], "mark": np.full(full.sum(), 1 + 2 * below, np.uint32)}


def told_apart(listed: DataFrame) -> DataFrame:
    """``listed`` with one segment of all that the same sets list, and none that only one set lists."""
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members{k}") for k in range(2)]
    by_segment = listed.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *members).where("n > 1")
    kept = by_segment.groupBy("n", "members0", "members1").agg(F.min("segment").alias("segment"))
    return listed.join(kept.select("segment"), "segment", "left_semi")


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Pairs ``(segment, node)`` such that any two similar sets share a segment, and no two segments have the same sets."""
    parts = range_count(docs, text_col, SEGMENT_RANGE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for _, _, data, offsets in blocks(batch.column(0)):
                    hashes, bounds = shingle_sets(data, offsets)
                    _, first = np.unique(node_ids(hashes, bounds), return_index=True)
                    kept = np.zeros(len(bounds) - 1, bool)
                    kept[first] = True
                    sizes = np.diff(bounds)
                    yield from segments(hashes[np.repeat(kept, sizes)], np.concatenate([[0], np.cumsum(sizes[kept])]))

        for x in gathered(found()):
            yield pack(SEGMENTS, parts, x["segment"], **x)

    def shared(table: pa.Table) -> pa.Table:
        x = unpack(SEGMENTS, table)
        order = np.argsort(x["segment"])
        runs = sorted_runs(x["segment"][order])
        length = np.diff(np.append(runs, len(order)))
        order = order[np.repeat(length > 1, length)]
        order = order[np.lexsort((x["mark"][order], x["node"][order], x["segment"][order]))]
        x = {name: values[order] for name, values in x.items()}
        new = np.ones(len(order), bool)
        new[1:] = (x["segment"][1:] != x["segment"][:-1]) | (x["node"][1:] != x["node"][:-1]) | (x["mark"][1:] != x["mark"][:-1])
        x = {name: values[new] for name, values in x.items()}
        runs = sorted_runs(x["segment"])
        other = np.ones(len(x["node"]), np.int64)
        other[1:] = (x["segment"][1:] != x["segment"][:-1]) | (x["node"][1:] != x["node"][:-1])
        sets = np.add.reduceat(other, runs) if len(runs) else other
        x["sets"] = np.repeat(sets, np.diff(np.append(runs, len(x["segment"]))))
        several = x["sets"] > 1
        return pa.Table.from_batches([pack(SHARED, parts, x["node"][several], **{n: v[several] for n, v in x.items()})])

    def listed(table: pa.Table) -> pa.Table:
        x = unpack(SHARED, table)
        order = np.lexsort((x["segment"], x["sets"], x["mark"], x["node"]))
        x = {name: values[order] for name, values in x.items()}
        new = np.ones(len(order), bool)
        new[1:] = (x["node"][1:] != x["node"][:-1]) | (x["mark"][1:] != x["mark"][:-1])
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(order)))
        rank = np.arange(len(order)) - np.repeat(first, counts)
        take = (x["mark"] & 1 == 1) | (rank < np.repeat(counts, counts) - (x["mark"] >> 2).astype(np.int64))
        return pa.table({"segment": x["segment"][take].view(np.int64), "node": x["node"][take].view(np.int64)})

    sent = docs.select(text_col).mapInArrow(cut, ddl(SEGMENTS))
    again = sent.groupBy("part").applyInArrow(shared, ddl(SHARED))
    return told_apart(stored(again.groupBy("part").applyInArrow(listed, "segment long, node long").distinct(), "jaccard_candidates"))


SETS = pa.struct([("node", pa.int64()), ("n_shingles", pa.int64()), ("shingles", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

#: Shingles are dealt into 512 buckets; a set's sketch has a bit for each bucket with an odd
#: number of them.  Sets that differ in d shingles have sketches that differ in d bits at most.
SKETCH = [f"s{k}" for k in range(8)]


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(texts * 512 + (hashes >> np.uint64(55)).astype(np.int64), minlength=512 * (len(bounds) - 1))
    bits = np.packbits((counts & 1).astype(bool)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(bounds)) * 8, pa.int32()), bits)


def may_be_similar(other: str) -> Column:
    """Whether two rows' sizes and sketches leave room for a similarity of 0.8."""
    differ = sum((F.bit_count(F.col(s).bitwiseXOR(F.col(f"{other}.{s}"))) for s in SKETCH), F.lit(0))
    return 9 * differ <= F.col("n_shingles") + F.col(f"{other}.n_shingles")


#: Near copies list many of the same segments.  Of the segments that a set lists, the least of
#: each of these shares is kept with it; two sets that have one of them in common meet there only.
PLACES = [f"place{k}" for k in range(8)]


def meeting_places(listed: DataFrame) -> DataFrame:
    """For each node of ``listed`` the least of its segments in each of the shares."""
    share = F.pmod("segment", F.lit(len(PLACES)))
    return listed.groupBy("node").agg(*[F.min(F.when(share == k, F.col("segment"))).alias(p) for k, p in enumerate(PLACES)])


def meet_here(other: str) -> Column:
    """Whether two rows of one segment are to be compared there, and not in another segment that both list."""
    common = [F.when(F.col(p) == F.col(f"{other}.{p}"), F.col(p)) for p in PLACES]
    return F.coalesce(*common, "segment") == F.col("segment")


#: Rounds in which a segment's sets are compared with one of them, before the rest are paired.
ROUNDS = 2


def measured(with_shingles: bool):
    """A function of texts that returns the node, the size and, if asked for, the shingles of each set."""
    kind = SETS if with_shingles else pa.struct(list(SETS)[:2])

    @arrow_udf(from_arrow_type(kind))
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for _, _, data, offsets in blocks(texts):
                hashes, bounds = shingle_sets(data, offsets)
                columns = [pa.array(node_ids(hashes, bounds).view(np.int64), mask=np.diff(bounds) == 0), pa.array(np.diff(bounds))]
                if with_shingles:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hashes.view(np.int64)))
                    columns.append(sketches(hashes, bounds))
                found.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.concat_arrays(found) if found else pa.array([], kind)

    return sets.asNondeterministic()


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (columns a, b) whose sets have a Jaccard similarity of 0.8 or more."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(other, "b").where(100 * shared >= 80 * (F.size("x") + F.size("y") - shared)).select("a", "b")


def linked(listed: DataFrame, sets: DataFrame) -> DataFrame:
    """Components ``(node, root)`` of the sets that are linked with others."""
    links = tested = None
    sketch = [F.col("sketch")[k].alias(s) for k, s in enumerate(SKETCH)]
    listed = stored(listed.join(sets.select("node", "n_shingles", *sketch), "node"), "jaccard_listed")
    other = ["node", "root", "n_shingles", *SKETCH]
    for turn in range(ROUNDS + 1):
        here = F.lit(True)
        now = listed.withColumn("root", F.col("node"))
        if links is not None:
            now = listed.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        if turn < ROUNDS:
            order = F.xxhash64("node", F.lit(turn)).alias("order")
            others = now.groupBy("segment").agg(F.min(F.struct(order, *other)).alias("other"))
        else:
            sizes = now.groupBy("segment", "root").agg(F.count(F.lit(1)).alias("n"))
            main = sizes.groupBy("segment").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
            now = now.join(main.where("roots > 1"), "segment").join(meeting_places(listed), "node")
            others = now.where("root <> main").select("segment", F.struct(*other, *PLACES).alias("other"))
            here = meet_here("other")
        pairs = (
            now.join(others.withColumnRenamed("segment", "_segment"), (F.col("segment") == F.col("_segment")) & (F.col("root") != F.col("other.root")) & may_be_similar("other") & here)
            .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))
            .distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "jaccard_pairs")
        found = stored(similar(pairs, sets), "jaccard_links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
    return components(links)


def similarity_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each text its id, ``n_shingles``, and ``component_id``: the least id that links lead to."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    nodes = stored(texts.select("id", measured(False)("text").alias("s")).select("id", "s.*"), "jaccard_nodes")
    listed = stored(candidates(texts), "jaccard_segments")
    asked = nodes.join(listed.select("node").distinct(), "node").groupBy("node").agg(F.min("id").alias("id"))
    asked = asked.select(F.col("id").alias("__id"), F.col("node").alias("__node"))
    sets = (
        texts.join(broadcast_if_small(asked), F.expr("id <=> __id"))
        .select("__node", measured(True)("text").alias("s"))
        .where("s.node = __node")
        .select("s.*")
        .dropDuplicates(["node"])
    )
    groups = linked(listed, stored(sets, "jaccard_sets"))
    least = nodes.where("node is not null").groupBy("node").agg(F.min("id").alias("first"))
    named = least.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = named.groupBy("root").agg(F.min("first").alias("component_id"))
    of_node = named.join(roots, "root").select("node", "component_id")
    return nodes.join(of_node, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return similarity_components(read_table(spark, tables, "documents"))
