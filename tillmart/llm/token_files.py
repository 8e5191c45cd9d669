"""Read and write a corpus as bit-packed token files sorted by document id.

    <folder>/ids/part-<range>-<attempt>.tok  token ids in ``bitpack`` format
    <folder>/documents/                      Parquet: doc_id, file, position, n_tokens
    <folder>/files/                          Parquet: file, start, n_tokens

Each task attempt writes its own file, and the two index tables only reference files from successful
attempts, so a lost executor leaves at most an orphaned file. Executors access the folder through
``pyarrow.fs``, which supports mounted file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.llm.bitpack import TokenFile, TokenFileWriter
from tillmart.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_text_size,
)
from tillmart.llm.tokenizer import ENCODE_BYTES, Tokenizer
from tillmart.llm.words import binary_array, lengths_to_offsets
from tillmart.session import materialize_to_dir
from tillmart.sources.files import FileSystemClient

_TOKENS_PER_BLOCK = 2**16
_TOKENS_PER_READ = 2**20
_DOCUMENT_INDEX_SCHEMA = "doc_id bigint, file string, position bigint, n_tokens bigint"
_FILE_INDEX_SCHEMA = "file string, start bigint, n_tokens bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer: Tokenizer) -> None:
    """Tokenize each text, append the end-of-text id, and write the token ids in ``doc_id`` order.

    Texts are range-partitioned by id in a single shuffle, and each partition becomes one file.
    Fails if the folder already contains an export.

    A null or empty text produces only the end-of-text id. Null ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored. Empty input produces no
    token files.
    """
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark, folder)
    fs_client.make_folder(f"{folder}/ids")
    # Range partitioning needs a tiebreaker to split identical rows across partitions.
    texts = select_id_and_text(docs).withColumn("origin", F.spark_partition_id())
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    write_partition = partial(
        _write_file, fs_client.qualified(f"{folder}/ids"), tokenizer
    )
    doc_index = materialize_to_dir(
        map_batches(sorted_texts, write_partition, _DOCUMENT_INDEX_SCHEMA),
        f"{folder}/documents",
    )

    file_sizes = doc_index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_sizes.select("file", start.alias("start"), "n_tokens").write.parquet(
        f"{folder}/files"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    file_index = (
        spark.read.schema(_FILE_INDEX_SCHEMA)
        .parquet(f"{folder}/files")
        .select("file", "start")
    )
    doc_index = (
        spark.read.schema(_DOCUMENT_INDEX_SCHEMA)
        .parquet(f"{folder}/documents")
        .join(file_index, "file")
    )
    # Set the partition count explicitly: the index is far smaller than the token data it points to.
    partitioned_index = doc_index.repartitionByRange(
        max(file_index.count(), 1), "file", "position"
    )
    read_partition = partial(
        _read_documents, FileSystemClient(spark, folder).qualified(f"{folder}/ids")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        partitioned_index.sortWithinPartitions("file", "position"),
        read_partition,
        schema,
    )


def _write_file(
    folder: str, tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = (
        f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.tok"
    )
    file_system, path = _resolve_file_system(folder)
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        writer = TokenFileWriter(stream, tokenizer.bits)
        for batch in rebatch_by_text_size(chain([first_batch], batches), ENCODE_BYTES):
            ids, bounds = tokenizer.encode(batch["text"])
            positions = len(writer) + bounds[:-1]
            for start in range(0, len(ids), _TOKENS_PER_BLOCK):
                writer.add_block(ids[start : start + _TOKENS_PER_BLOCK])
            yield {
                "doc_id": batch["doc_id"],
                "file": pa.repeat(file_name, batch.num_rows),
                "position": positions,
                "n_tokens": np.diff(bounds),
            }
        writer.finish()


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system, path = _resolve_file_system(folder)
    for batch in chain.from_iterable(map(_split_contiguous_reads, batches)):
        positions = batch["position"].to_numpy()
        bounds = lengths_to_offsets(batch["n_tokens"].to_numpy())
        with file_system.open_input_file(
            f"{path}/{batch['file'][0].as_py()}"
        ) as stream:
            ids = TokenFile(stream).read(int(positions[0]), int(bounds[-1]))
        yield {
            "doc_id": batch["doc_id"],
            "start": batch["start"].to_numpy() + positions,
            "n_tokens": batch["n_tokens"],
            "ids": binary_array(ids, bounds),
        }


def _split_contiguous_reads(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index rows into slices that each need one small, contiguous file read."""
    file_starts, positions, sizes = (
        index[c].to_numpy() for c in ("start", "position", "n_tokens")
    )
    is_boundary = (
        (np.diff(file_starts) != 0)
        | (np.diff(positions) != sizes[:-1])
        | (np.diff(positions // _TOKENS_PER_READ) != 0)
    )
    bounds = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), index.num_rows]
    return (index[start:stop] for start, stop in pairwise(bounds))


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
