"""Write token sequences as length-delimited binary records, and read them with random access.

A record folder contains `<name>.records` and `<name>.index` files (see `record_format`) and the
Parquet table `manifest`, which lists them in order. Tasks write the files through `pyarrow.fs`, so
the folder can be on any shared file system that Arrow supports: a mount, HDFS, S3 or GCS. Files are
renamed into place only when complete, task retries are idempotent (same name, same bytes), and the
manifest is written last, so executor loss and aborted runs never leave a partially readable dataset.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from proportia.llm.corpus import (
    block_count,
    limit_arrow_batch_size,
    task_count,
    sanitized_text,
)
from proportia.llm.record_format import (
    INDEX_ENTRY_DTYPE,
    CorruptRecord,
    from_frame,
    encode_frame,
)
from proportia.llm.token_ids import tokenize_batches
from proportia.llm.words import offsets, slices_by_size
from proportia.operators.ordering import SlicedWindow
from proportia.runtime import materialize
from proportia.sources.filesystem import children, qualify_path

_FILE_STATS_SCHEMA = "name string, n_records bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, start bigint"


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize documents into a new folder, in ascending `doc_id` order, and return the manifest.

    Every row becomes a record; a null or empty text produces one containing only `end_id`. Null ids
    sort first, and duplicate ids are ordered by a hash of the text. Each task processes about
    `file_bytes` of text, and rolls over to a new file whenever the current one reaches that size.
    """
    spark, folder = docs.sparkSession, qualify_path(docs.sparkSession, folder)
    if children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    limit_arrow_batch_size(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    num_partitions = task_count(block_count(docs, file_bytes))
    rows = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    rows = rows.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        sort_keys
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_frames(tokenize_batches(batches, tokenizer_json.value, end_id))
        for file_index, first_record in enumerate(records):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}"
            yield _write_file(folder, name, chain([first_record], records), file_bytes)

    window = SlicedWindow([], "name")
    file_stats = window.slice(
        materialize(rows.mapInArrow(write_partition, _FILE_STATS_SCHEMA))
    )
    manifest = window.running_totals(file_stats, ["n_tokens"]).selectExpr(
        "name", "n_records", "n_tokens", "n_tokens_so_far - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, record and token counts, and starting token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read every record as `doc_id`, `start` (its global token offset) and `token_ids`.

    Each frame is located through the index and validated. With `shuffle_seed`, each task reads its
    files, and the records within each file, in a seeded random order, as in a training epoch.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_info in batch.to_pylist():
                yield from _read_file(folder, file_info, shuffle_seed is not None)

    manifest = read_manifest(spark, folder)
    files = manifest.withColumn("draw", xxhash64("name", lit(shuffle_seed or 0)))
    files = files.repartition(task_count(manifest.count())).sortWithinPartitions("draw")
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids array<int>"
    )


def _iter_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
    """Yield the encoded frame and token count of each row."""
    for batch in batches:
        sequences = batch["token_ids"].to_numpy(zero_copy_only=False)
        for doc_id, tokens in zip(batch["doc_id"].to_pylist(), sequences, strict=True):
            yield encode_frame(doc_id, tokens), len(tokens)


def _write_file(
    folder: str, name: str, records: Iterator[tuple[bytes, int]], file_bytes: int
) -> pa.RecordBatch:
    """Write records until the file is full, then write its index and return its manifest row."""
    index_entries = []
    bytes_written = 0
    total_tokens = 0
    with _open_atomic_output(folder, f"{name}.records") as sink:
        for frame, num_tokens in records:
            sink.write(frame)
            index_entries.append((bytes_written, len(frame), total_tokens))
            bytes_written, total_tokens = (
                bytes_written + len(frame),
                total_tokens + num_tokens,
            )
            if bytes_written >= file_bytes:
                break
    with _open_atomic_output(folder, f"{name}.index") as sink:
        sink.write(np.array(index_entries, INDEX_ENTRY_DTYPE).tobytes())
    return pa.record_batch(
        {"name": [name], "n_records": [len(index_entries)], "n_tokens": [total_tokens]}
    )


def _read_file(folder: str, file_info: dict, shuffle: bool) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{root}/{file_info['name']}.index") as source:
        index = np.frombuffer(source.read(), INDEX_ENTRY_DTYPE)
    if len(index) != file_info["n_records"]:
        raise CorruptRecord(
            f"the index of {file_info['name']} does not list all of its records"
        )
    if shuffle:
        index = np.random.default_rng(file_info["draw"] % 2**64).permutation(index)
    with filesystem.open_input_file(f"{root}/{file_info['name']}.records") as source:
        for row_slice in slices_by_size(index["frame_bytes"], 1 << 20):
            frames = (
                source.read_at(size, offset)
                for offset, size, _ in index[row_slice].tolist()
            )
            doc_ids, sequences = zip(*map(from_frame, frames), strict=True)
            list_offsets = offsets([len(tokens) for tokens in sequences]).astype(
                np.int32
            )
            flat_tokens = np.concatenate(sequences).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": index[row_slice]["tokens_before"].astype(np.int64)
                    + file_info["start"],
                    "token_ids": pa.ListArray.from_arrays(list_offsets, flat_tokens),
                }
            )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), str(Path(folder.removeprefix("file:")))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    filesystem.move(temp_path, f"{root}/{name}")
