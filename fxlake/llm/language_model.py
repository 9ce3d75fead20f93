"""Scoring texts with a hierarchical Pitman-Yor language model learnt from the corpus.

The words of all training texts are customers of one restaurant, each different word a dish. Its tables are customers of
the spelling restaurants (``fxlake.llm.spelling``), which share their parents from context to context. Gibbs sweeps
seat the customers again, given the last state of the other restaurants: a sweep is one pass over the vocabulary, whose
table totals and spelling counts are all that the driver keeps. On top, every word is a context with a restaurant for
the word that follows it; all of them share the restaurant of all words as their parent. The chances used for scoring
are averages over sweeps. A word never seen in training is one event, whatever it is.

The chance of a word after another is its own chance times a factor of the word before and, if training has the pair, a
factor of the pair. Every word of a text is once before another, so both of its own factors are summed together.
Scoring meets each text with the vocabulary and the pairs. The most frequent ones, a bounded number, are sent to every
task; only the rarer words and pairs of a text are joined by shuffling.

Most pairs are seen once, and their factor depends on their two words alone. A training text has seen its own pairs, so it
takes each for one seen once, and the table of pairs says what the others have beyond that. Pairs seen once are in the
table only if a text that is held out has them, or if both of their words are rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.collocations import is_marked, marked
from fxlake.llm.spelling import (DISCOUNT, STRENGTH, SYMBOLS, Spelling, averaged, sample_spelling, seat, spelt,
                                 uniform_spelling)
from fxlake.llm.storage import brief_shuffles, passing, small_batches, stage
from fxlake.llm.word_hashes import hash_joined, scrambled, text_batches

SWEEPS, SETTLING = 4, 1
#: Words, and pairs of words, that every task holds at most.
FREQUENT_WORDS, FREQUENT_PAIRS = 200_000, 500_000
#: Words whose pairs are too many to be joined by shuffling, at most; Spark's driver holds each of them for every join.
HOT_WORDS = 20_000
#: Texts meet the rarer pairs in so many parts, one after another, so that only a part is in shuffle files at a time.
PARTS = 4
#: Tables in the sweeps that count.
TABLES = [f"tables_{sweep}" for sweep in range(SETTLING, SWEEPS)]
#: Closes every text as a word of its own; the byte occurs in no UTF-8 text.
END = b" \xff"
WORD_BATCH_BYTES = 1 << 21
#: Pairs that are seated together; they take turns, so few at a time take as many steps as these.
SEATED_PAIRS = 1 << 16
#: Above the key of every word and pair.
NO_KEY = np.uint64(2**64 - 1)
#: Bits of a key by which it is looked up.
BEGINNING = 20
#: Pairs are counted in parts of about so many tokens.
PART_TOKENS = 1 << 20


@dataclass(frozen=True)
class Totals:
    """Tokens, different words, and words seen once and twice, over the training texts."""

    tokens: int
    words: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        """The usual estimate from words seen once and twice."""
        return (self.once + 0.5) / (self.once + 2 * self.twice + 1)

    def base(self, seen: np.ndarray | int) -> np.ndarray:
        """log10 of the add-one chance of words by how often they were seen."""
        return np.log10((seen + 1) / (self.tokens + self.words + 1))


def held_out(doc_id: Column) -> Column:
    """Texts set aside from learning: one in seven by a checksum of the id; a null id is never one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def spelt_out(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The words at these places of joined texts, in lower case, without making Python objects of them."""
    lengths = stops - starts
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(SYMBOLS[data[places]].tobytes())])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, a place of each, and the number of each key among them."""
    found, number = np.unique(keys, return_inverse=True)
    place = np.empty(len(found), np.int64)
    place[number] = np.arange(len(keys))
    return found, place, number


def vocabulary(texts: DataFrame) -> DataFrame:
    """(key, word, seen) of every word of ``texts``, closing words included; counts are merged before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for encoded in text_batches(batch["text"].to_pylist(), WORD_BATCH_BYTES, END):
                hashes, _, data, starts, stops = hash_joined(encoded)
                keys, place, number = distinct(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), spelt_out(data, starts[place], stops[place]), pa.array(np.bincount(number))],
                    ["key", "word", "seen"])
    counted = texts.select("text").mapInArrow(count, "key long, word binary, seen long")
    with small_batches(texts.sparkSession):
        return stage(counted.groupBy("key", "word").agg(F.sum("seen").alias("seen")), "vocabulary")


def joined_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of a batch of vocabulary rows, and their words joined."""
    _, _, data, starts, stops = hash_joined(batch["word"].to_pylist())
    return batch["key"].to_numpy().view(np.uint64), batch["seen"].to_numpy(), data, starts, stops


def word_tables(totals: Totals, held: float, spelling: Spelling, sweep: int, words: tuple) -> np.ndarray:
    """Tables of each word in one sweep, given the restaurant's tables and the spelling of the sweep before."""
    keys, seen, data, starts, stops = words
    mass = (STRENGTH + totals.discount * held) * 10 ** spelling.word_chances(data, starts, stops)
    return seat(seen, mass, totals.discount, keys, sweep)


def sweep_words(words: DataFrame, totals: Totals, held: float, spelling: Spelling, sweep: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Seats all words once: the restaurant's tables, and the spelling events with their customers.

    There are at most 2**24 different events; event -1 carries the tables.
    """
    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, seen, data, starts, stops = places = joined_words(batch)
            tables = word_tables(totals, held, spelling, sweep, places)
            symbols, contexts = spelt(data, starts)
            inside = np.repeat(tables, stops - starts + 1)
            ends = np.cumsum(stops - starts + 1)
            at = np.arange(ends[-1]) + np.repeat(starts - ends + stops - starts + 1, stops - starts + 1)
            events, place = np.unique(contexts[at].astype(np.int64) << 8 | symbols[at], return_inverse=True)
            customers = np.bincount(place, inside, len(events)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"event": np.append(events, -1),
                                              "customers": np.append(customers, int(tables.sum()))})
    found = (words.select("key", "word", "seen").mapInArrow(seated, "event long, customers long")
             .groupBy("event").agg(F.sum("customers").alias("customers")).orderBy("event").toArrow())
    events, customers = found["event"].to_numpy(), found["customers"].to_numpy()
    real = events >= 0
    return float(customers[~real].sum()), events[real], customers[real]


@dataclass(frozen=True)
class Model:
    totals: Totals
    states: tuple[tuple[float, Spelling], ...]
    tables: float
    spelling: Spelling

    def chances(self, seen: np.ndarray, tables: np.ndarray, spelt_log: np.ndarray) -> np.ndarray:
        """log10 of the chance of words by their counts, mean tables and spelling."""
        d = self.totals.discount
        new = (STRENGTH + d * self.tables) * 10 ** spelt_log
        return np.log10((seen - d * tables + new) / (STRENGTH + self.totals.tokens))


def learn(words: DataFrame) -> Model:
    """Gibbs sweeps over a vocabulary table. Without words, every text is scored by a uniform spelling."""
    totals = Totals(*words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*"), F.count_if(F.col("seen") == 1),
                               F.count_if(F.col("seen") == 2)).first())
    held, spelling, states, samples, tables = float(totals.words), uniform_spelling(), [], [], []
    for sweep in range(SWEEPS):
        if sweep >= SETTLING:
            states.append((held, spelling))
        held, events, customers = sweep_words(words, totals, held, spelling, sweep)
        spelling = sample_spelling(events, customers, spelling, sweep)
        if sweep >= SETTLING:
            samples.append(spelling)
            tables.append(held)
    return Model(totals, tuple(states), float(np.mean(tables)), averaged(samples))


def scored_words(words: DataFrame, model: Model) -> DataFrame:
    """(key, seen, base, score) of every word: log10 of its add-one chance and of its mean chance in the model."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, seen, data, starts, stops = places = joined_words(batch)
            tables = np.mean([word_tables(model.totals, held, spelling, SETTLING + i, places)
                              for i, (held, spelling) in enumerate(model.states)], axis=0)
            chances = model.chances(seen, tables, model.spelling.word_chances(data, starts, stops))
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "seen": batch["seen"],
                                              "base": model.totals.base(seen), "score": chances})
    return stage(words.select("key", "word", "seen").mapInArrow(
        score, "key long, seen long, base double, score double"), "scored-words")


def frequent(words: DataFrame, most: int = FREQUENT_WORDS) -> Column:
    """True for the most frequent words, ``most`` at most, by a limit on their count.

    Counts are tallied on a logarithmic scale, so that only a few hundred numbers reach the driver.
    """
    step = F.floor(F.log2("seen") * 8)
    total = 0
    for level, number in words.groupBy(step.alias("level")).count().orderBy(F.desc("level")).collect():
        if total + number > most:
            return step > level
        total += number
    return F.lit(True)


@dataclass(frozen=True)
class Lexicon:
    """Frequent words or pairs by ascending key, each with a row of numbers; the last row, of zeros, is for all others."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def first(self) -> np.ndarray:
        """The first place of every beginning of a key. Keys are hashes, so hardly any share one."""
        return np.searchsorted(self.keys, np.arange(1 << BEGINNING, dtype=np.uint64) << np.uint64(64 - BEGINNING)).astype(np.int32)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its numbers, or zeros."""
        place = self.first[hashes >> np.uint64(64 - BEGINNING)]
        before = np.flatnonzero(self.keys[place] < hashes)
        while len(before):
            place[before] += 1
            before = before[self.keys[place[before]] < hashes[before]]
        found = self.keys[place] == hashes
        return found, self.values[np.where(found, place, len(self.keys) - 1)]


def lexicon(table: DataFrame, *names: str) -> Lexicon:
    """Collects a bounded ``table``; a last entry that no word has keeps look-ups within bounds."""
    known = table.select("key", *names).toArrow()
    keys = known["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Lexicon(np.append(keys[order], NO_KEY),
                   np.vstack([np.column_stack([known[n].to_numpy() for n in names]).astype(float)[order], np.zeros(len(names))]))


def preceding(hashes: np.ndarray) -> np.ndarray:
    """The word before each word of joined texts that are all closed by END; the start follows an end."""
    return np.concatenate([hash_joined([END])[0], hashes[:-1]])


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return before ^ (after << np.uint64(1) | after >> np.uint64(63))


def pair_key() -> Column:
    """``pair_keys`` of the columns before and after."""
    return F.col("before").bitwiseXOR(F.shiftleft("after", 1).bitwiseOR(F.shiftrightunsigned("after", 63)))


def pair_blocks(encoded: list[bytes], common: np.ndarray, parts: int, learnt: bool) -> Iterator[pa.RecordBatch]:
    """The different pairs of joined texts as (part, short, asked, before, after, seen), the last three as bytes of numbers.

    Pairs of two words in ``common`` are short: they have the places of the words there, and others the keys. Those of
    texts that are not learnt from were seen 0 times; these, and pairs of two other words, are asked for.
    """
    end = hash_joined([END])[0]
    words, order = np.unique(np.append(end, hash_joined(encoded)[0]), return_inverse=True)
    pairs, seen = np.unique(order[:-1] * len(words) + order[1:], return_counts=True)
    before, after = np.divmod(pairs, len(words))
    place = np.searchsorted(common[:-1], words)
    is_common = common[place] == words
    part = (scrambled(pair_keys(words[before], words[after])) % np.uint64(parts)).astype(np.int64)
    number = is_common[before].astype(np.int8) + is_common[after]
    for both in range(3):
        here = np.flatnonzero(number == both)
        here = here[np.argsort(part[here] * len(part) + here)]
        edges = np.append(np.flatnonzero(np.diff(part[here], prepend=-1)), len(here))
        names = place.astype(np.uint32) if both == 2 else words
        numbers = names[before[here]], names[after[here]], (seen[here] * learnt).astype(np.uint32)
        rows = len(edges) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[here[edges[:-1]]]), pa.array([both == 2] * rows, pa.bool_()), pa.array([both == 0 or not learnt] * rows, pa.bool_()),
             *(pa.BinaryArray.from_buffers(pa.binary(), rows, [None, pa.py_buffer((edges * n.itemsize).astype(np.int32).tobytes()),
                                                               pa.py_buffer(n.tobytes())]) for n in numbers)],
            ["part", "short", "asked", "before", "after", "seen"])


def word_pairs(docs: DataFrame, common: np.ndarray, tokens: int) -> DataFrame:
    """(before, after, seen) of neighbouring words that training texts have more than once, or once if they are asked for.

    ``common`` has the ascending keys of frequent words, and a last entry that no word has. The number of parts follows
    that of the training ``tokens``, so a part has the same size in any corpus.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for learnt in (True, False):
                texts = batch.filter(pa.array([held != learnt for held in batch["held_out"].to_pylist()], pa.bool_()))["text"]
                for encoded in text_batches(texts.to_pylist(), WORD_BATCH_BYTES, END):
                    yield from pair_blocks(encoded, common, tokens // PART_TOKENS + 1, learnt)

    def count(part: pa.Table) -> pa.Table:
        short = part["short"].to_pylist()
        before, after = (np.concatenate([common[np.frombuffer(raw, np.uint32)] if s else np.frombuffer(raw, np.uint64)
                                         for s, raw in zip(short, part[side].to_pylist())]) for side in ("before", "after"))
        counts = [np.frombuffer(raw, np.uint32) for raw in part["seen"].to_pylist()]
        asked = np.repeat(part["asked"].to_numpy(), [len(c) for c in counts])
        _, place, number = distinct(pair_keys(before, after))
        seen = np.bincount(number, np.concatenate(counts)).astype(np.int64)
        kept = np.flatnonzero((seen > 1) | (seen == 1) & (np.bincount(number, asked) > 0))
        # In order of the first word, files hold hardly more than the second.
        kept = kept[np.argsort(before[place[kept]])]
        return pa.table({"before": before[place[kept]].view(np.int64), "after": after[place[kept]].view(np.int64), "seen": seen[kept]})
    blocks = docs.select("text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        cut, "part long, short boolean, asked boolean, before binary, after binary, seen binary")
    return blocks.groupBy("part").applyInArrow(count, "before long, after long, seen long")


def with_words(pairs: DataFrame, words: DataFrame, side: str) -> DataFrame:
    """``pairs`` with the columns of ``words`` for the word at ``side``; rows of words that are ``often`` stay in place."""
    words = words.withColumnRenamed("key", side)
    often, rare = F.broadcast(words.filter("often").drop("often")), words.filter("not often").drop("often")
    return pairs.join(often, side).unionByName(pairs.join(often.select(side), side, "left_anti").join(rare, side))


def seated_pairs(pairs: DataFrame, turn: int) -> DataFrame:
    """The tables of each pair in every sweep that counts, given those of its whole context in the same columns."""
    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after = (batch[c].to_numpy().view(np.uint64) for c in ("before", "after"))
            seen, chance, keys = batch["seen"].to_numpy(), batch["chance"].to_numpy(), pair_keys(before, after)
            tables = [seat(seen, (STRENGTH + DISCOUNT * batch[name].to_numpy()) * chance, DISCOUNT, keys, 2 * sweep + turn)
                      for sweep, name in enumerate(TABLES, SETTLING)]
            yield pa.RecordBatch.from_arrays([batch[c] for c in ("before", "after", "seen", "chance")] + [
                pa.array(t.astype(np.int64)) for t in tables], ["before", "after", "seen", "chance", *TABLES])
    return pairs.select("before", "after", "seen", "chance", *TABLES).mapInArrow(
        seated, "before long, after long, seen long, chance double, " + ", ".join(f"{t} long" for t in TABLES))


def follow_factors(pairs: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """log10 of the factors of words that come before others (key, mass, factor), and of pairs (key, seen, factor, beyond).

    ``pairs`` are those of ``word_pairs``; ``words`` has key, seen, score and often. A pair seen once has one table; only
    the others are seated. Every word comes before another as often as it is seen, which gives the number of its pairs
    seen once. ``beyond`` is the factor of a pair without that of one seen once. Totals of a context are sums over the
    table of pairs, so a context of any size is spread over tasks.
    """
    chances = words.select("key", "often", F.pow(F.lit(10.0), "score").alias("chance"))
    with ExitStack() as tables_in_use:
        def held_for_now(df: DataFrame, name: str) -> DataFrame:
            return tables_in_use.enter_context(passing(df, name))

        with small_batches(pairs.sparkSession):
            pairs = held_for_now(pairs, "word-pairs")
        again = pairs.filter("seen > 1").groupBy(F.col("before").alias("key")).agg(
            F.sum("seen").alias("places"), F.count("*").alias("repeated"))
        once = F.col("seen") - F.coalesce("places", F.lit(0))
        start = held_for_now(words.join(again, "key", "left").select(
            "key", "often", "seen", once.alias("once"), (once + F.coalesce("repeated", F.lit(0))).alias("different")), "contexts")
        with passing(with_words(pairs.filter("seen > 1"), chances, "after"), "repeated-pairs") as repeated, \
                small_batches(pairs.sparkSession, SEATED_PAIRS):
            held = start.select("key", "often", *(F.col("different").alias(t) for t in TABLES))
            sums = seated_pairs(with_words(repeated, held, "before"), 0).groupBy(F.col("before").alias("key")).agg(
                *(F.sum(t).alias(t) for t in TABLES))
            held = held_for_now(start.join(sums, "key", "left").select(
                "key", "often", *((F.col("once") + F.coalesce(t, F.lit(0))).alias(t) for t in TABLES)), "context-tables")
            mean = sum((F.col(t) for t in TABLES), F.lit(0.0)) / len(TABLES)
            seated = held_for_now(seated_pairs(with_words(repeated, held, "before"), 1).select(
                "before", "after", "seen", "chance", mean.alias("tables")), "seated-pairs")
        sums = seated.groupBy(F.col("before").alias("key")).agg(F.sum("tables").alias("tables"))
        tables = F.col("once") + F.coalesce("tables", F.lit(0.0))
        mass = stage(start.join(sums, "key", "left").select(
            "key", "often", "seen", (STRENGTH + DISCOUNT * tables).alias("mass")), "context-mass")
        once = with_words(pairs.filter("seen = 1"), chances, "after").withColumn("tables", F.lit(1.0))
        known = with_words(once.unionByName(seated), mass.drop("seen"), "before")
        gain = F.log10(1 + (F.col("seen") - DISCOUNT * F.col("tables")) / (F.col("mass") * F.col("chance")))
        # Written once: every text meets these pairs several times.
        factors = stage(known.select(pair_key().alias("key"), "seen", gain.cast("float").alias("factor"), (
            gain.cast("float") - gain_once(F.col("mass"), F.col("chance"))).alias("beyond")), "pair-factors")
    return mass.select("key", "mass", F.log10(F.col("mass") / (STRENGTH + F.col("seen"))).alias("factor")), factors


def gain_once(mass: Column, chance: Column) -> Column:
    """log10 of the factor of a pair seen once, by the mass of its first word and the chance of its second; 0 if one is infinite."""
    return F.log10(1 + (1 - DISCOUNT) / (mass * chance)).cast("float")


def lists(chosen: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """The chosen values of each text, whose first places are ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, chosen.cumsum())[bounds].astype(np.int32)), pa.array(values[chosen]))


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every text with a model of the texts that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram) and score, both the log10 chance of the whole text, and perplexity by the model. A null
    text counts as empty, and repeated rows each give a row. Nothing is capped: vocabulary and pairs grow with the corpus.
    Without training texts every word is new, which is certain, and scores are 0.
    """
    with brief_shuffles(docs.sparkSession):
        return scored_texts(docs)


def scored_texts(docs: DataFrame) -> DataFrame:
    """The work of ``score_texts``; all but the last, small join is done when it returns."""
    texts = docs.filter(~held_out(F.col("doc_id")))
    words = vocabulary(texts)
    model = learn(words)
    scored = scored_words(words, model)
    # The end of a text is always among the frequent words, so that a rarer one has its neighbour in the same text.
    end = hash_joined([END])[0]
    often = frequent(scored) | (F.col("key") == int(end.view(np.int64)[0]))
    common = lexicon(scored.filter(often), "base").keys
    factors, pairs = follow_factors(word_pairs(docs, common, model.totals.tokens), scored.withColumn("often", frequent(scored, HOT_WORDS)))
    followed = stage(scored.withColumn("often", often).join(factors, "key").select(
        "key", "often", "base", (F.col("score") + F.col("factor")).alias("score"), F.pow(F.lit(10.0), "score").alias("chance"),
        "mass"), "followed-words")
    known = lexicon(followed.filter("often"), "base", "score", "chance", "mass")
    often = frequent(pairs, FREQUENT_PAIRS)
    known_pairs = lexicon(pairs.filter(often), "factor")
    # Most pairs seen once are not looked up, as a bitmap of fixed size lacks them. A full one only lets more be looked up.
    repeated = marked(pairs.filter("seen > 1"))
    never = float(model.totals.base(0))
    unseen = float(np.log10(max(1 - scored.agg(F.coalesce(F.sum(F.pow(F.lit(10.0), "score")), F.lit(0.0))).first()[0], 1e-12)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for encoded in text_batches(batch["text"].to_pylist(), end=END):
                rows = batch.slice(done, len(encoded))
                done += len(encoded)
                hashes, bounds, *_ = hash_joined(encoded)
                keys = pair_keys(preceding(hashes), hashes)
                (found, own), (paired, gain) = known.look_up(np.append(end, hashes)), known_pairs.look_up(keys)
                # What a pair seen once needs to know of its words; infinite where it has no part in a text.
                learnt = np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False), np.diff(bounds)) & ~paired
                mass, chance = np.where(learnt & found[:-1], own[:-1, 3], np.inf), np.where(learnt & found[1:], own[1:, 2], np.inf)
                apart = ~paired & ~(learnt & (found[:-1] | found[1:]))
                found, own = found[1:], own[1:, :2]
                own[:, 1] += gain[:, 0] + np.log10(1 + (1 - DISCOUNT) / (mass * chance)).astype(np.float32)
                sums = [np.add.reduceat(numbers, bounds[:-1]) for numbers in (found.astype(float), own[:, 0], own[:, 1])]
                yield pa.RecordBatch.from_arrays(
                    [rows["row"], rows["doc_id"].cast(pa.int64()), pa.array(np.diff(bounds)), *map(pa.array, sums),
                     lists(~found, bounds, hashes.view(np.int64)), lists(~found, bounds, mass),
                     lists(~found, bounds, np.append(chance[1:], np.inf)),
                     lists(apart, bounds, keys.view(np.int64)), lists(~paired & ~apart & is_marked(repeated, keys), bounds, keys.view(np.int64))],
                    ["row", "doc_id", "n_tokens", "known", "base", "score", "rare", "mass_before", "chance_after", "pairs", "pairs_beyond"])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    with small_batches(docs.sparkSession):
        met = stage(rows.mapInArrow(
            meet, "row long, doc_id long, n_tokens long, known double, base double, score double, rare array<long>, "
            "mass_before array<double>, chance_after array<double>, pairs array<long>, pairs_beyond array<long>"), "scored-texts")
    table = followed.filter("not often").select("key", F.col("base").alias("word_base"), F.col("score").alias("word_score"), "chance", "mass")
    word_score = F.col("word_score") + gain_once(F.col("mass_before"), F.col("chance")) + gain_once(F.col("mass"), F.col("chance_after"))
    rare = met.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), "mass_before", "chance_after"))).join(table, "key", "left").select(
        "row", F.col("word_base").isNotNull().cast("long").alias("known"), F.coalesce("word_base", F.lit(never)).alias("base"),
        F.coalesce(word_score, F.lit(unseen)).alias("score"))
    rest = rare
    for part in range(PARTS):
        here = F.pmod("key", F.lit(PARTS)) == part
        met_pairs = met.select("row", F.explode("pairs").alias("key"), F.lit(False).alias("once")).unionByName(
            met.select("row", F.explode("pairs_beyond").alias("key"), F.lit(True).alias("once"))).filter(here)
        gains = stage(met_pairs.join(pairs.filter(~often & here).hint("shuffle_hash"), "key").groupBy("row").agg(
            F.sum(F.when(F.col("once"), F.col("beyond")).otherwise(F.col("factor"))).alias("score")), "pair-scores")
        rest = rest.unionByName(gains.select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "score"))
    rest = rest.groupBy("row").agg(
        *(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    none = F.lit(0.0)
    return met.join(rest, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", none)).alias("score")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
