"""Token ids of a corpus in flat binary files, to be memory-mapped by training jobs.

A folder holds parts in ascending order of doc_id. Part ``NAME`` is three files: ``NAME.bin``, the ids of all its
documents one after another as unsigned little-endian integers (16 bits where the vocabulary allows, else 32);
``NAME.offsets``, where each document starts in it, and its end, as unsigned 64-bit integers; and ``NAME.docs``, the
doc_ids as signed 64-bit integers. ``parts`` is a Parquet table of the parts with their base, the number of ids
in all parts before, from a prefix sum over the parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm.storage import stage
from fxlake.llm.token_ids import ID_TYPE, encoder

PART_COLUMNS = "part int, name string, width int, documents long, tokens long"
OFFSET_TYPE, DOC_TYPE = np.dtype("<u8"), np.dtype("<i8")
#: Stands for a null doc_id in the files.
NO_DOC = np.iinfo(np.int64).min


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """A file system and the path on it, for a local path or a URI that pyarrow knows."""
    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")


def write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one partition's documents and returns its row of the parts table.

    Every attempt writes files of its own name; only those of the attempt that Spark accepts get into the table.
    """
    number, name = TaskContext.get().partitionId(), uuid.uuid4().hex
    encode = encoder(tokenizer)
    width = 2 if max(encode.vocabulary_size, end_id + 1) <= 1 << 16 else 4
    end = np.array([end_id], ID_TYPE).tobytes()
    system, root = open_folder(folder)
    offsets, docs = [0], []
    with system.open_output_stream(f"{root}/{name}.bin") as ids_file:
        for batch in batches:
            docs += [NO_DOC if d is None else d for d in batch["doc_id"].to_pylist()]
            for text in batch["text"]:
                ids = np.frombuffer(encode.encode(text.as_py()) + end, ID_TYPE)
                ids_file.write(ids.astype(f"<u{width}").tobytes())
                offsets.append(offsets[-1] + len(ids))
    if not docs:
        return
    for suffix, values, kind in (("offsets", offsets, OFFSET_TYPE), ("docs", docs, DOC_TYPE)):
        with system.open_output_stream(f"{root}/{name}.{suffix}") as file:
            file.write(np.array(values, kind).tobytes())
    yield pa.RecordBatch.from_pydict({
        "part": pa.array([number], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()),
        "documents": [len(docs)], "tokens": [offsets[-1]]})


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the ids of every text, each followed by ``end_id``, below the shared ``folder``.

    Returns the parts table. Documents are dealt to parts by ranges of doc_id, nulls first; equal ids by
    text. A null text has the end id only. The tokenizer's path must be readable on every executor.
    """
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = stage(ordered.mapInArrow(
        lambda batches: write_part(batches, folder, tokenizer, end_id), PART_COLUMNS), "token-parts")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("bigint")))
    based.write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def map_file(folder: str, name: str, kind: np.dtype) -> np.ndarray:
    """The values of a file: mapped into memory where it is local, read where it is remote."""
    system, root = open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", kind, "r")
    with system.open_input_file(f"{root}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files alone.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken over the ids as 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = map_file(folder, f"{part['name']}.bin", np.dtype(f"<u{part['width']}"))
            offsets = map_file(folder, f"{part['name']}.offsets", OFFSET_TYPE).astype(np.int64)
            docs = map_file(folder, f"{part['name']}.docs", DOC_TYPE)
            sums = [zlib.crc32(ids[a:b].astype(ID_TYPE)) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(docs, mask=docs == NO_DOC), "start": offsets[:-1] + part["base"],
                "n_tokens": np.diff(offsets), "ids_crc32": pa.array(sums, pa.int64())})
    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition("name").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
