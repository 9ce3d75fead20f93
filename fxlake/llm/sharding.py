"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link value (here, equal texts) are neighbours. They start in shards given by a hash. In every
round each link counts its members by shard and names as homes the shards that hold most of them, as many as
the link needs at one shard's capacity; members elsewhere ask to move to a home. A shard takes in only as many
as it has room for. When nobody moves any more, or after a fixed number of rounds, documents without links fill the
shards up to numbers that differ by one at most. Only counts per shard, a number fixed by the caller, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.ordering import running_positions
from fxlake.llm.storage import stage

ROUNDS = 8
ROW_OVERHEAD = 16
CHUNK_ROWS = 1000


def link_homes(members: DataFrame, capacity: int) -> DataFrame:
    """For each link and shard that holds members of it: ``homes``, the link's shards with most members.

    ``homes`` is an array of (members, shard). There is a row per shard so that a join with the members spreads a link
    that holds many of them. Links of one member are left out.
    """
    tally = members.groupBy("link", "shard").agg(F.count("*").alias("held"))
    ranked = F.sort_array(F.collect_list(F.struct(
        -F.col("held"), F.xxhash64("link", "shard").alias("tie"), "held", "shard")))
    needed = F.ceil(F.sum("held") / F.lit(float(max(capacity, 1)))).cast("int")
    homes = tally.groupBy("link").agg(F.slice(ranked, F.lit(1), needed).alias("homes"), F.sum("held").alias("members"))
    return tally.select("link", "shard").join(homes.filter("members > 1").drop("members"), "link")


def ask_to_move(members: DataFrame, capacity: int) -> DataFrame:
    """Adds ``wish``, the shard each linked node wants to be in, and ``counts``, true on one row of each node.

    Nodes with equal ``turn`` are let in or turned away together: all of a link that fits one shard.
    """
    known = members.join(link_homes(members, capacity), ["link", "shard"])
    here = F.get(F.filter("homes", lambda home: home["shard"] == F.col("shard")), F.lit(0))
    away = F.element_at("homes", (F.pmod(F.xxhash64("node"), F.size("homes")) + 1).cast("int"))
    home = F.coalesce(here, away)
    turn = F.when(F.size("homes") == 1, F.xxhash64("link")).otherwise(F.xxhash64("node")).alias("turn")
    best = F.max("home").over(Window.partitionBy("node"))
    return (known.select("node", "link", "shard", F.struct(home["held"], home["shard"], turn).alias("home"))
            .select("node", "link", "shard", best["shard"].alias("wish"), best["turn"].alias("turn"),
                    (F.col("link") == F.min("link").over(Window.partitionBy("node"))).alias("counts")))


def propagate(links: DataFrame, shards: int, capacity: int, rounds: int = ROUNDS) -> DataFrame:
    """(node, shard) of every node in ``links``, a table of distinct (node, link) pairs.

    A link of one node has no say. ``capacity`` is the most nodes a shard should take.
    """
    members = links.select("node", "link", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    for turn in range(rounds):
        asked = stage(ask_to_move(members, capacity), "shard-wishes")
        load, demand = [0] * shards, [0] * shards
        for shard, wish, nodes in asked.filter("counts").groupBy("shard", "wish").count().collect():
            load[shard] += nodes
            demand[wish] += nodes * (shard != wish)
        open_share = [max(0.0, min(1.0, (capacity - held) / max(wanted, 1))) for held, wanted in zip(load, demand)]
        chance = F.pmod(F.xxhash64("turn", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        welcome = chance < F.element_at(F.lit(open_share), F.col("wish") + 1)
        members = asked.select("node", "link", F.when(welcome, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        if not any(share and wanted for share, wanted in zip(open_share, demand)):
            break
    return members.groupBy("node").agg(F.min("shard").alias("shard"))


def fill_evenly(nodes: DataFrame, shards: int) -> DataFrame:
    """Gives every node a shard and a slot, so that shards differ by one node at most.

    ``nodes`` is a stored table whose ``shard`` is null for nodes that may go anywhere. A shard keeps its nodes up
    to its number and the rest join those without a shard, who take the free slots in order.
    """
    total = nodes.count()
    number = [total // shards + (s < total % shards) for s in range(shards)]
    chunk = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(max(1, total // (shards * CHUNK_ROWS))))
    settled = running_positions(nodes.filter("shard is not null").withColumns({"chunk": chunk, "one": F.lit(1)}),
                                ["shard"], "chunk", ["node"], {"slot": "one"})
    settled = stage(settled.drop("chunk", "one"), "settled-nodes")
    fits = F.col("slot") < F.element_at(F.lit(number), F.col("shard") + 1)
    kept = [0] * shards
    for shard, held in settled.filter(fits).groupBy("shard").count().collect():
        kept[shard] = held
    gaps = [sum(number[:s]) - sum(kept[:s]) for s in range(shards + 1)]
    loose = nodes.filter("shard is null").unionByName(settled.filter(~fits).drop("slot"))
    chunk = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(max(1, total // CHUNK_ROWS)))
    loose = running_positions(loose.withColumns({"chunk": chunk, "one": F.lit(1)}), [], "chunk", ["node"], {"place": "one"})
    shard = F.size(F.filter(F.lit(gaps[1:]), lambda gap: gap <= F.col("place")))
    loose = loose.withColumn("shard", shard).withColumn(
        "slot", F.col("place") - F.element_at(F.lit(gaps), F.col("shard") + 1) + F.element_at(F.lit(kept), F.col("shard") + 1))
    return settled.filter(fits).unionByName(loose.select(settled.columns))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for every document; equal texts are neighbours.

    Shards hold equal numbers of rows, at most one apart (law ``rows``), so adding a shard deals all
    documents anew and grown_shard is null. ``size`` is the text's bytes plus a fixed overhead; a null text has no
    bytes and is not linked. Repeated rows each get a place. Texts are read once and not shuffled.
    """
    text = F.col("text")
    nodes = stage(docs.select(
        F.monotonically_increasing_id().alias("node"), "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("link")),
        "shard-nodes")
    homes = propagate(nodes.filter("link is not null").select("node", "link"), shards, nodes.count() // shards)
    placed = fill_evenly(stage(nodes.drop("link").join(homes, "node", "left"), "shard-homes"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
