"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A text is cut at line breaks and after sentence ends. Every paragraph hashes to a wide
vector of +1 and -1 entries, and the fingerprint is the sum of the vectors, each
entry modulo ``2**16``. The order of paragraphs does not matter, equal multisets of
paragraphs have equal fingerprints, and adding or taking away a paragraph adds or
subtracts its vector. Since the entries are random signs, the squared distance of two
fingerprints estimates how many paragraphs the texts do not share.

Everything is a DataFrame expression. The positive entries are counted in packed
sums (two entries of 32 bits in one bigint), which hold more paragraphs than fit in a
string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.ordering import range_buckets

PARAGRAPH_BREAK = r"[\r\n]+|(?<=[.!?]) +"
SEEDS = (11, 23)
SHIFTS, FIELDS = 32, 2
LANES = len(SEEDS) * SHIFTS * FIELDS
ENTRY_MASK = 1 | 1 << SHIFTS
FIELD_MASK = (1 << SHIFTS) - 1
MODULUS = 1 << 16


def packed_sums(paragraph: Column) -> dict[str, Column]:
    """Aggregates over the paragraphs of one text; an empty paragraph adds nothing."""
    filled = paragraph != ""
    sums = {"_paragraphs": F.sum(filled.cast("bigint"))}
    for seed in SEEDS:
        hashed = F.when(filled, F.xxhash64(F.lit(seed), paragraph)).otherwise(F.lit(0).cast("bigint"))
        for shift in range(SHIFTS):
            sums[f"_sum_{seed}_{shift}"] = F.sum(F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(ENTRY_MASK)))
    return sums


def vector() -> Column:
    """The signed entries of the fingerprint from the packed sums."""
    packed = F.array(*[F.col(f"_sum_{seed}_{shift}") for seed in SEEDS for shift in range(SHIFTS)])
    entries = F.flatten(F.transform(packed, lambda long: F.array(*[
        F.shiftright(long, field * SHIFTS).bitwiseAND(F.lit(FIELD_MASK)) for field in range(FIELDS)])))
    return F.transform(entries, lambda positive: positive * 2 - F.col("_paragraphs"))


def with_paragraph(entries: Column, paragraph: Column, times: int = 1) -> Column:
    """The fingerprint's vector after a paragraph was added so many times, or taken away if ``times`` is negative."""
    hashes = F.array(*[F.xxhash64(F.lit(seed), paragraph) for seed in SEEDS])
    bits = F.flatten(F.transform(hashes, lambda h: F.flatten(F.array(*[F.array(*[
        F.shiftrightunsigned(h, shift + field * SHIFTS).bitwiseAND(F.lit(1)) for field in range(FIELDS)]) for shift in range(SHIFTS)]))))
    return F.when(paragraph != "", F.zip_with(entries, bits, lambda entry, bit: entry + (bit * 2 - 1) * times)).otherwise(entries)


def as_text(entries: Column) -> Column:
    """Four hexadecimal digits per entry, modulo 2**16."""
    return F.array_join(F.transform(entries, lambda e: F.lpad(F.hex(F.pmod(e, F.lit(MODULUS))), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """1 for the same paragraphs, about 0 for none in common; two empty texts are alike."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i.cast("double") * j), F.lit(0.0), lambda s, v: s + v)
    norms = dot(a, a) + dot(b, b)
    return F.when(norms == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(a, b) / norms)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys``: the keys and ``entries``, the fingerprint's vector.

    A null text counts as empty and has an all-zero vector. Other columns are left out.
    The paragraphs of one text are summed where they are read, so texts do not move.
    """
    parts = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), PARAGRAPH_BREAK)).alias("_paragraph"))
    summed = parts.groupBy(*keys).agg(*[c.alias(n) for n, c in packed_sums(F.col("_paragraph")).items()])
    return summed.select(*keys, vector().alias("entries"))


def with_followers(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) as ``_bucket, _place, doc_id, body, follower, _guest``.

    ``follower`` is the text of the next document by ascending doc_id (nulls first, equal ids by text);
    the last is followed by the first. Each range of ids also gets the first document of the next
    range as a guest, so all later steps stay within a range. The order of ranges is
    found on one row per range.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(range_buckets(docs, "doc_id").alias("_bucket"), "doc_id", body.alias("body"))
    ranges = Window.partitionBy(F.lit(0)).orderBy("_bucket")
    everywhere = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = rows.select("_bucket").distinct().select(
        "_bucket", F.coalesce(F.lag("_bucket").over(ranges), F.last("_bucket").over(everywhere)).alias("_host"))
    firsts = rows.groupBy("_bucket").agg(F.min(F.struct("doc_id", "body")).alias("_first"))
    guests = firsts.join(hosts, "_bucket").select("_host", "_first.*")
    both = rows.withColumn("_guest", F.lit(False)).unionByName(
        guests.select(F.col("_host").alias("_bucket"), "doc_id", "body", F.lit(True).alias("_guest")))
    order = Window.partitionBy("_bucket").orderBy("_guest", "doc_id", "body")
    return both.select("*", F.row_number().over(order).alias("_place"), F.lead("body").over(order).alias("follower"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how alike they are.

    The edited copy keeps the first half of the code points (the longer one) and continues with as many
    of the next document's as were cut. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. Texts are shuffled once, by ranges of doc_id. Repeated
    rows each give a row; an empty table gives an empty result.
    """
    length = F.char_length("body")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("body"), F.lit(1), length - half),
                      F.substring(F.coalesce("follower", F.lit("")), F.lit(1), half))
    keys = ["_bucket", "_guest", "_place", "doc_id", "n_chars", "edited_sha256", "_edited"]
    texts = (with_followers(docs)
             .withColumns({"n_chars": length.cast("bigint"), "edited": edited})
             .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
             .select("_bucket", "_guest", "_place", "doc_id", "n_chars", "edited_sha256",
                     F.posexplode(F.array("body", "edited")).alias("_edited", "text")))
    hashed = fingerprints(texts, keys)
    both = hashed.groupBy(*keys[:-1]).agg(
        F.max(F.when(F.col("_edited") == 0, F.col("entries"))).alias("own"),
        F.max(F.when(F.col("_edited") == 1, F.col("entries"))).alias("changed"))
    after = F.lead("own").over(Window.partitionBy("_bucket").orderBy("_place"))
    return (both.withColumn("next", after).filter(~F.col("_guest"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))
