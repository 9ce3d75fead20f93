"""Jobs that apply the training-data operators to a folder of corpus tables.

Each takes ``(spark, root)``, reads the whole table it is about and returns one row per
document (or query vector) for the later steps of a data pipeline to join with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import (collocations, language_model, lattice, merkle, mixture, multiset_hash, neighbours, packing,
                        parity_join, quality, sharding, token_counts, token_files)
from fxlake.llm.token_ids import default_path
from fxlake.session import run_folder


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a 512-token context."""
    return token_counts.count_tokens(read(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of the sources, half as large again as the corpus, takes of every document."""
    return mixture.words_taken(read(spark, root, "documents"), mixture.Mix())


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent fingerprint of every document and of its half-replaced copy."""
    return multiset_hash.edited_fingerprints(read(spark, root, "documents"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files, each closed by id 2, and reads their places and checksums back."""
    folder = run_folder(spark, "token-files")
    token_files.write_tokens(read(spark, root, "documents"), folder, default_path(), end_id=2)
    return token_files.read_tokens(spark, folder)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), end_id=0, capacity=2048)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    return quality.score_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one (by id), among all others."""
    vectors = read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in 40 shards of equal row counts, equal texts side by side."""
    return sharding.shard_documents(read(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return parity_join.near_duplicate_groups(read(spark, root, "documents"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model of the corpus finds every document."""
    return language_model.score_texts(read(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.98 or more."""
    return lattice.near_copies(read(spark, root, "embeddings"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The proof of every document against the root of the whole dataset, and whether it holds after tampering."""
    return merkle.audited(read(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, root, "documents"))
