"""A Merkle tree over a table of documents, and a proof for every one of them.

Every document is a leaf. The leaves of a source, in order, are joined three by three into nodes until one is left, the
source's top; the tops of all sources, in order, are joined in the same way into the root. Nodes are stored by digest: a
record holds the five generations below its node, at most 363 digests, and equal nodes share one record.

Proofs are read off from the root down. Documents that take the same way travel as one row: at each record it splits
into the nodes five generations below, each with the nodes that were left aside on its way. Only the last record is met by
every document itself. The number of joins is a fifth of the tree's height, which is 5 for a trillion documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.ordering import range_buckets, running_positions
from fxlake.llm.storage import stage

FANOUT, GENERATIONS = 3, 5
BLOCK = FANOUT ** GENERATIONS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts one after another; missing parts count for nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it, so that no value can pass for two."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def height(leaves: Column) -> Column:
    """Generations between a number of leaves and their top; none if there is one leaf."""
    return F.size(F.filter(F.lit([FANOUT ** level for level in range(39)]), lambda most: most < leaves))


def numbered_sources(leaves: DataFrame) -> DataFrame:
    """(source, tree, left) of every source: its place in order of its name, null first, and the height of its tree."""
    sources = leaves.groupBy("source").agg(height(F.count("*")).alias("left"), F.lit(1).cast("long").alias("one"))
    parts = stage(sources.repartitionByRange("source").withColumn("part", F.spark_partition_id()), "sources")
    return running_positions(parts, [], "part", ["source"], {"tree": "one"}).select("source", "tree", "left")


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and more) with the number of their tree, its height and their place in it."""
    sources = numbered_sources(leaves).withColumnRenamed("source", "name")
    known = leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumns(
        {"chunk": range_buckets(leaves, "doc_id"), "one": F.lit(1).cast("long")})
    placed = running_positions(known, ["tree"], "chunk", ["doc_id", "leaf"], {"place": "one"})
    return stage(placed.drop("chunk", "one"), "placed-leaves")


def joined(nodes: Column) -> Column:
    """The generation above ``nodes``."""
    above = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(above, lambda i: digest(*(F.get(nodes, i * FANOUT + k) for k in range(FANOUT))))


def records(nodes: DataFrame) -> DataFrame:
    """Joins the nodes (tree, place, digest, left) of unfinished trees: the nodes up to five generations above.

    Each has ``below``, the generations below it, lowest first. A group has at most 243 nodes.
    """
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("left").alias("left"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
    blocks = blocks.withColumn("g0", F.col("nodes.digest"))
    for level in range(GENERATIONS):
        blocks = blocks.withColumn(f"g{level + 1}", joined(F.col(f"g{level}")))
    levels = F.least("left", F.lit(GENERATIONS))
    generations = F.array(*(f"g{level}" for level in range(GENERATIONS + 1)))
    return stage(blocks.select(
        "tree", F.col("block").alias("place"), F.get(F.get(generations, levels), F.lit(0)).alias("digest"),
        (F.col("left") - levels).alias("left"), F.slice(generations, F.lit(1), levels).alias("below")), "records")


def grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top (tree, digest) of every tree of ``nodes`` (tree, place, digest, left), and the records (digest, below)."""
    tallest = nodes.agg(F.max("left")).first()[0] or 0
    tops, stored = [nodes.filter("left = 0")], []
    for _ in range(-(-tallest // GENERATIONS)):
        level = records(nodes.filter("left > 0"))
        nodes = level.select("tree", "place", "digest", "left")
        tops.append(nodes.filter("left = 0"))
        stored.append(level.select("digest", "below"))
    every = reduce(DataFrame.unionByName, stored) if stored else nodes.select(
        "digest", F.lit(None).cast("array<array<string>>").alias("below")).limit(0)
    return reduce(DataFrame.unionByName, tops).select("tree", "digest"), every.dropDuplicates(["digest"])


def set_aside(below: Column, place: Column) -> Column:
    """The nodes left aside on the way from a record's node down to the node at ``place`` of its lowest generation."""
    steps = []
    for level in reversed(range(GENERATIONS)):
        nodes, at = F.get(below, F.lit(level)), F.floor(place / FANOUT ** level).cast("int")
        digit = at % FANOUT
        first = at - digit
        steps.append(F.when(F.size(below) > level, F.struct(
            F.concat_ws("", F.when(digit > 0, F.get(nodes, first)), F.when(digit > 1, F.get(nodes, first + 1))).alias("before"),
            F.concat_ws("", F.when(digit < 1, F.get(nodes, first + 1)), F.when(digit < 2, F.get(nodes, first + 2))).alias("after"))))
    return F.array_compact(F.array(*steps))


def descend(tops: DataFrame, stored: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place and more) with all columns of their tree's row in ``tops``, and their path.

    ``tops`` has tree, digest, left and path, the way from the root so far; ``path`` goes on from there.
    """
    tallest = tops.agg(F.max("left")).first()[0] or 0
    carried = [c for c in tops.columns if c not in ("digest", "left", "path")]
    front, arrived = tops.withColumn("block", F.lit(0).cast("long")), []
    for turn in range(max(1, -(-tallest // GENERATIONS))):
        met = front.join(stored, "digest", "left")
        arrived.append(met.filter(F.col("left") <= GENERATIONS).select(*carried, "block", "path", "below"))
        if turn * GENERATIONS + GENERATIONS >= tallest:
            break
        further = met.filter(F.col("left") > GENERATIONS).select("*", F.posexplode(F.get("below", F.lit(0))).alias("at", "node"))
        front = stage(further.select(
            *carried, F.col("node").alias("digest"), (F.col("left") - F.size("below")).alias("left"),
            (F.col("block") * BLOCK + F.col("at")).alias("block"),
            F.concat("path", set_aside(F.col("below"), F.col("at"))).alias("path")), "ways")
    last = reduce(DataFrame.unionByName, arrived)
    own = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    return own.join(last, ["tree", "block"]).withColumn("path", F.when(F.col("below").isNull(), F.col("path")).otherwise(
        F.concat("path", set_aside(F.col("below"), F.col("place") % BLOCK)))).drop("block", "below")


def proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and more) with subroot, root and path, the siblings from the leaf to the root.

    Leaves of a source are ordered by doc_id, a null one first; leaves of one doc_id by their digest.
    """
    placed = placed_leaves(leaves)
    tops, stored = grow(placed.select("tree", "place", F.col("leaf").alias("digest"), "left"))
    tops = stage(tops, "tops")
    sources = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                          height(F.lit(tops.count())).alias("left"))
    root, upper = grow(sources)
    start = root.select("tree", "digest", F.col("digest").alias("root"), height(F.lit(tops.count())).alias("left"),
                        F.array().cast(PATH).alias("path"))
    ways = descend(start, upper, sources.select("tree", "place", F.col("digest").alias("subroot")))
    heights = placed.groupBy("tree").agg(F.first("left").alias("left"))
    ways = ways.select(F.col("place").alias("tree"), F.col("subroot").alias("digest"), "subroot", "root", "path")
    return descend(stage(ways.join(heights, "tree"), "ways"), stored, placed.drop("left")).drop("tree", "place").withColumn(
        "path", F.reverse("path"))


def siblings(path: Column) -> Column:
    """Digest of all siblings of a path, level by level."""
    return digest(F.transform(path, lambda step: F.concat(step["before"], step["after"])))


def fold(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, start, lambda node, step: digest(step["before"], node, step["after"]))


def without_line_ends(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(""))


def audited(docs: DataFrame) -> DataFrame:
    """Proves every document against the root, half of them after their line ends were deleted.

    Tampered are the documents whose doc_id has an even checksum. Returns doc_id, leaf, subroot, root and proof_sha256 of
    the stored documents, folded_root as it follows from the document at hand, and verified, which is true if it is the root.
    Any column may be null, and other columns are ignored. Repeated rows are leaves of their own. An empty table has no root
    and gives no rows.
    """
    original = [F.col(c) for c in FIELDS]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = stage(docs.select(
        "source", "doc_id", leaf(*original).alias("leaf"),
        F.when(tampered, leaf(*original[:-1], without_line_ends(F.col("text")))).alias("changed")), "leaves")
    proven = proofs(leaves).withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", siblings(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
