"""Scoring documents for quality from the shape of their text.

Features are counts over the whole text: kinds of characters, repeated words and lines, lengths. An additive model
learns from a bounded sample of labelled documents and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.additive_model import AdditiveModel
from fxlake.llm.storage import stage

FEATURES = ("words", "new_words", "word_length", "new_lines", "line_words", "capitals", "capital_words", "digits",
            "stops", "exclamations", "symbols", "bars", "long_words", "other_bytes")
MARKS = np.zeros((256, 7))
for kind, characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?", "!", "#$%&*@^~=+<>/\\_{}[]", "|")):
    MARKS[list(characters.encode()), kind] = 1
MARKS[128:, 6] = 1


def text_features(text: str) -> tuple[float, ...]:
    """The features of one text, in the order of FEATURES; an empty text has zeros."""
    words, lines = text.split(), text.split("\n")
    if not words:
        return (0.0,) * len(FEATURES)
    count, different = len(words), set(words)
    raw = text.encode()
    capitals, digits, stops, exclamations, symbols, bars, other = np.bincount(
        np.frombuffer(raw, np.uint8), minlength=256) @ MARKS
    return (np.log1p(count), len(different) / count, len(raw) / count, len(set(lines)) / len(lines),
            np.log1p(count / len(lines)), capitals / len(raw), sum(map(str.isupper, different)) / len(different),
            digits / count, stops / count, exclamations / count, symbols / count, bars / count,
            max(map(len, different)), other / len(raw))


def with_features(docs: DataFrame) -> DataFrame:
    """doc_id and the features of every text; a null text counts as empty."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "") for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *map(pa.array, rows.T)],
                                             ["doc_id", *FEATURES])
    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Documents set aside from learning: every fifth by a checksum of the id; a null id is never one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def fit_quality(features: DataFrame, labels: DataFrame, most_rows: int) -> AdditiveModel:
    """A model of ``labels.quality`` from at most ``most_rows`` labelled documents, chosen by hash of the id."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = (features.filter(~held_out(F.col("doc_id"))).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).toPandas())
    return AdditiveModel().fit(sample[list(FEATURES)].to_numpy(), sample["quality"].to_numpy())


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more.

    The model is that of ``score_quality``. Texts are read twice, to learn and to score, and never shuffled.
    """
    model = fit_quality(stage(with_features(docs), "quality-features"), labels, most_rows)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t or "") for t in texts]).reshape(-1, len(FEATURES))))
    return docs.filter(score(F.col("text")) >= threshold)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_rows: int = 20_000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) for every document.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1, nulls are left out). Language, source and the
    id itself are no inputs. Texts are read once; repeated rows each give a row. The learning sample is
    bounded by ``most_rows`` whatever the size of the corpus.
    """
    features = stage(with_features(docs), "quality-features")
    model = fit_quality(features, labels, most_rows)

    @F.pandas_udf("double")
    def score(columns: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(columns[list(FEATURES)].to_numpy()))
    scored = features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             score(F.struct(*FEATURES)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
