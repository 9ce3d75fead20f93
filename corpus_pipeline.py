"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, root)``, where ``docs`` has the columns of the documents table and ``root`` is the
folder of corpus tables, and works on all documents that the stage before it kept. ``run`` writes every stage's result
below the session's checkpoint folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import mixture, packing, parity_join, quality
from fxlake.llm.storage import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts; rows without a doc_id stay."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality.accepted(docs, labels).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near copies."""
    groups = parity_join.near_duplicates(docs)
    copies = groups.filter("node <> component").select(F.col("node").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The texts of a mix of the sources by weight: a row for each turn in which a document is taken.

    A document that is taken in part has the text of that part.
    """
    return mixture.mixed_texts(docs, mixture.Mix(block_words=2048)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, end_id=0, capacity=2048)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs
