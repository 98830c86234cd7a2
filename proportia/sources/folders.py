"""Read a directory tree into a DataFrame with the `photo_files` schema.

Spark's `binaryFile` source skips empty files and any file or directory whose name starts with a dot
or an underscore. Such uploads must be reported, so this module traverses the tree breadth-first,
distributing each level's directories across tasks. `root` is an absolute path accessible to all
executors, or any URI supported by Arrow's file systems.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proportia.runtime import (
    materialize_with_metrics,
    create_small_df,
    ensure_min_partitions,
)
from proportia.sources.images import select_images

_LISTING_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, file_size bigint, is_folder boolean"
)
_ENTRIES_PER_PAGE = 10_000
_FILES_PER_BATCH = 16


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` with relative `file_path`, UTC `modified_at` and `file_size`."""
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(root.rstrip("/"))
        for folder in (
            path for batch in batches for path in batch.column(0).to_pylist()
        ):
            for page in _iter_listing_pages(filesystem, f"{base_path}/{folder}"):
                entries = [
                    {
                        "file_path": entry.path.removeprefix(base_path).lstrip("/"),
                        "modified_at": entry.mtime,
                        "file_size": entry.size,
                        "is_folder": entry.type == FileType.Directory,
                    }
                    for entry in page
                ]
                yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    file_dfs = []
    folders_df = create_small_df(spark, [("",)], "file_path string")
    pending_count = 1
    while pending_count:
        level_df, metrics = materialize_with_metrics(
            folders_df.mapInArrow(list_entries, schema), folders=count_if("is_folder")
        )
        file_dfs.append(level_df.where(~col("is_folder")).drop("is_folder"))
        folders_df = ensure_min_partitions(
            level_df.where("is_folder").select("file_path")
        )
        pending_count = metrics["folders"]
    return reduce(DataFrame.unionByName, file_dfs)


def _iter_listing_pages(
    filesystem: FileSystem, folder: str
) -> Iterator[Sequence[FileInfo]]:
    """Yield a directory's entries in pages.

    Only local or mounted directories are listed lazily; other listings are loaded fully into memory.
    """
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            for page in batched(entries, _ENTRIES_PER_PAGE):
                yield filesystem.get_file_info([entry.path for entry in page])
    else:
        yield from batched(
            filesystem.get_file_info(FileSelector(folder)), _ENTRIES_PER_PAGE
        )


def with_content(listing_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's bytes as `content`. Unreadable files get empty bytes."""

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(root.rstrip("/"))

        def read_bytes(path: str) -> bytes:
            try:
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    return file.read()
            except OSError:
                return b""

        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = [read_bytes(path) for path in chunk["file_path"].to_pylist()]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    schema = StructType(list(listing_df.schema)).add("content", "binary")
    return ensure_min_partitions(listing_df).mapInArrow(read_files, schema)


def scan_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the images under `root`, with their filename, stem and extension."""
    return select_images(list_folder(spark, root))
