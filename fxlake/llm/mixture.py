"""Mixing sources to target weights, as a table of which block of which source goes where.

The words of each source, document after document, are packed into blocks of a fixed number of words. The mix is a
row of slots, cut into output shards. Each source fills a fixed number of slots, and a pseudorandom
permutation of all slots deals them out, so the source counts of a shard are a multinomial draw, given these
totals. The n-th slot of a source takes the block that a pseudorandom permutation of the source's block numbers
puts at n; when the source is used up, another permutation starts over. Blocks meet slots in a join by
(source, block), so a source of any size is spread over its blocks. DataFrame expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.ordering import running_positions
from fxlake.llm.storage import stage

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 4
#: Steps out of the permuted square's unused rest; each one is unlikely, and small squares need few.
WALK = 24


@dataclass(frozen=True)
class Mix:
    """``share``: words of the mix per word of all documents. ``repeats``: most times a word is taken.

    ``weights`` go to the sources by code point, null last, and start over when there are more sources.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    repeats: int = 2
    block_words: int = 128
    shard_slots: int = 1024
    seed: int = 7


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def permuted(index: Column, size: Column, *seeds: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. size - 1, for the given seeds.

    A rectangle of about square root by square root holds all indexes. Each round shifts every row by a hash of its
    number, or every column, which permutes the rectangle; an index that lands past the size goes round again.
    """
    columns = F.greatest(F.ceil(F.sqrt(size.cast("double"))), F.lit(1)).cast("bigint")
    rows = F.greatest(F.ceil(size / columns), F.lit(1)).cast("bigint")

    def shift(place: Column, turn: Column) -> Column:
        by_row = F.pmod(place["column"] + F.pmod(F.xxhash64(turn, place["row"], *seeds), columns), columns)
        by_column = F.pmod(place["row"] + F.pmod(F.xxhash64(turn, place["column"], *seeds), rows), rows)
        return F.struct(F.when(turn % 2 == 0, place["row"]).otherwise(by_column).alias("row"),
                        F.when(turn % 2 == 0, by_row).otherwise(place["column"]).alias("column"))

    def once(value: Column) -> Column:
        start = F.struct(F.floor(value / columns).cast("bigint").alias("row"), F.pmod(value, columns).alias("column"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, shift,
                           lambda place: place["row"] * columns + place["column"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), once(index),
                       lambda value, _: F.when(value < size, value).otherwise(once(value)))


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: source, source_id (its rank), source_size, target, blocks, draws and first_draw.

    The mix is shared by weight. A source whose share exceeds ``repeats`` times its size stops there and the rest is
    shared again: filling the sources by limit per weight, the level reached is the highest of the levels
    that remain after each of them.
    """
    alone = Window.partitionBy(F.lit(0))
    by_source = alone.orderBy(F.col("source").asc_nulls_last())
    by_limit = alone.orderBy(F.col("limit") / F.col("weight"), "source_id")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_id", F.row_number().over(by_source))
               .withColumns({"weight": F.element_at(weights, (F.col("source_id") - 1) % len(mix.weights) + 1),
                             "limit": F.col("source_size") * F.lit(float(mix.repeats)),
                             "wanted": F.sum("source_size").over(alone) * mix.share}))
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    sources = sources.withColumn("level", level).withColumn(
        "target", F.least("limit", F.max("level").over(alone) * F.col("weight")))
    blocks = F.ceil(F.col("source_size") / mix.block_words).cast("bigint")
    draws = F.when(F.col("source_size") == 0, 0).otherwise(F.round(F.col("target") / F.col("source_size") * blocks))
    upto = alone.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)
    return (sources.withColumns({"blocks": blocks, "draws": draws.cast("bigint")})
            .withColumn("first_draw", F.coalesce(F.sum("draws").over(upto), F.lit(0).cast("bigint")))
            .withColumn("slots", F.sum("draws").over(alone))
            .select("source", "source_id", "source_size", "target", "blocks", "draws", "first_draw", "slots"))


def deal_slots(sources: DataFrame, mix: Mix, stretch: int = 1 << 14, task_slots: int = 1 << 17) -> DataFrame:
    """Every slot of the mix: slot, shard, source_id, block, and ``turn``, how often the source was used up before.

    The slots of a source are listed in stretches, which are dealt to one task for about ``task_slots`` slots.
    """
    tasks = -(-(sources.agg(F.sum("draws")).first()[0] or 0) // task_slots) or 1
    stretches = sources.filter("draws > 0").select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("draws") - 1, F.lit(stretch).cast("bigint"))).alias("low"))
    high = F.least(F.col("low") + stretch, F.col("draws")) - 1
    draws = stretches.repartition(tasks, "source_id", "low").select("*", F.explode(F.sequence("low", high)).alias("draw"))
    turn, seed = F.floor(F.col("draw") / F.col("blocks")), F.lit(mix.seed)
    slot = permuted(F.col("first_draw") + F.col("draw"), F.col("slots"), seed)
    block = permuted(F.pmod("draw", "blocks"), F.col("blocks"), seed, F.col("source_id"), turn)
    return draws.select(slot.alias("slot"), "source_id", block.alias("block"), turn.alias("turn")).withColumn(
        "shard", F.floor(F.col("slot") / mix.shard_slots))


def cut_blocks(placed: DataFrame, mix: Mix) -> DataFrame:
    """Documents placed in their source's row of words, cut at the block borders.

    Adds block, first_word (in the document) and words to the columns; documents without words drop out.
    """
    first, last = F.floor(F.col("start") / mix.block_words), F.floor((F.col("start") + F.col("size") - 1) / mix.block_words)
    pieces = placed.filter("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
    low = F.greatest(F.col("start"), F.col("block") * mix.block_words)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * mix.block_words)
    return pieces.withColumns({"first_word": low - F.col("start"), "words": high - low})


def mix_sources(docs: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """Two tables: all documents placed in their source, and the spans of them that the mix takes.

    ``docs`` has doc_id, source and text; other columns are left out. The first table has doc_id, size (words; a null
    text has none), source_id, source_size, target and start (words of the source before it). The second has
    shard, slot, source_id, start, doc_id, first_word, words and turn; each word is taken at most ``repeats``
    times. Equal inputs give equal mixes. The texts are read once and never shuffled.
    """
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "source-sizes")
    sources = stage(source_targets(sizes, mix), "source-targets")
    chunks = -(-sizes.count() // 1000) or 1
    known = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    keyed = known.select("doc_id", "size", "source_id", "source_size", "target",
                         F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    placed = stage(running_positions(keyed, ["source_id"], "chunk", ["doc_id", "size"], {"start": "size"}), "source-places")
    # The slots are listed from a few source rows, by whose size Spark would take them for small and broadcast them.
    slots = deal_slots(sources, mix).hint("merge")
    spans = cut_blocks(placed.select("doc_id", "size", "source_id", "start"), mix).join(slots, ["source_id", "block"])
    return placed, spans.select("shard", "slot", "source_id", "start", "doc_id", "first_word", "words", "turn")


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """The texts of a mix, with the columns of ``docs``: a row for each turn in which a document is taken.

    A document taken as a whole keeps its text; of one taken in part, the row has the parts in order, with the white space
    before each word. ``n_chars`` is set to the new length. Rows are told apart by all their values, so those without a
    doc_id and different texts under one doc_id are mixed like any other; equal rows are taken as often as each would be.
    """
    keyed = docs.withColumn("_row", F.struct(F.xxhash64(*docs.columns), F.xxhash64(F.lit(mix.seed), *docs.columns)))
    _, spans = mix_sources(keyed.select(F.col("_row").alias("doc_id"), "source", "text"), mix)
    parts = spans.groupBy("source_id", "start", "doc_id", "turn").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_parts"), F.sum("words").alias("_taken"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_parts", lambda part: F.slice(
        F.col("_words"), (part["first_word"] + 1).cast("int"), part["words"].cast("int")))), "")
    taken = (keyed.dropDuplicates(["_row"]).join(parts.select(F.col("doc_id").alias("_row"), "_parts", "_taken"), "_row")
             .withColumn("_whole", F.col("_taken") == word_count(F.col("text")))
             .withColumn("_words", F.when(~F.col("_whole"), words))
             .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(cut)))
    return taken.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def words_taken(docs: DataFrame, mix: Mix) -> DataFrame:
    """doc_id, size, source_size, target and taken, the words the mix takes of the document, for every document."""
    placed, spans = mix_sources(docs, mix)
    taken = spans.groupBy("source_id", "start").agg(F.sum("words").alias("taken"))
    filled = placed.filter("size > 0").join(taken, ["source_id", "start"], "left")
    every = filled.unionByName(placed.filter("size = 0"), allowMissingColumns=True)
    return every.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"))
