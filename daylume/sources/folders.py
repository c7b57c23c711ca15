"""List and read directories of raw files on the executors.

Spark's built-in file sources hold the file listing on the driver, and skip empty files and names that start with
``_`` or ``.``. This module uses PyArrow file systems instead: local and mounted disks, HDFS, S3, GCS and Azure. The
task functions are nested so that they are serialised by value and shipped with the job.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daylume.operators.reshape import create_literal_df
from daylume.operators.skew import get_shuffle_partitions
from daylume.storage import StoragePath

# ``store`` is the URI of the file system root; ``location`` is the absolute path within it.
LISTING_SCHEMA = "store string, location string, landed_at timestamp"

# Number of directory levels (e.g. station and day) that are repartitioned across tasks during listing.
# Deeper levels are listed recursively within the same task.
_DISTRIBUTED_LISTING_LEVELS = 2

_BATCH_BYTES = 1 << 23

# Matches the checksum sidecar files that Hadoop writes next to data files.
_CHECKSUM_FILE_PATTERN = r"\..+\.crc"


def list_source_files(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Return one row per file under ``sources``, which may be directories, files or glob patterns.

    Fails if a source matches nothing or a directory cannot be listed.
    """
    schema = f"{LISTING_SCHEMA}, unopened boolean"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def list_entries(store: str, location: str, recursive: bool) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(store)
        file_infos = [filesystem.get_file_info(root.rstrip("/") + location)]
        if file_infos[0].type == fs.FileType.Directory:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(file_infos[0].path, recursive=recursive)
            )
        for entry in file_infos:
            is_directory = entry.type == fs.FileType.Directory
            if not (
                recursive
                if is_directory
                else re.fullmatch(_CHECKSUM_FILE_PATTERN, entry.base_name)
            ):
                yield store, entry.path.removeprefix(
                    root.rstrip("/")
                ), entry.mtime, is_directory

    def expand_directories(listing_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["unopened"]:
                        rows = [
                            dict(zip(row, entry))
                            for entry in list_entries(
                                row["store"], row["location"], recursive
                            )
                        ]
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield batch.filter(
                    ~batch["unopened"].to_numpy(zero_copy_only=False)
                ).cast(arrow_schema)

        return listing_df.mapInArrow(expand_batches, schema)

    roots = [
        (*_split_uri(uri), None, True)
        for source in sources
        for uri in StoragePath(spark, source).matches()
    ]
    listing_df = expand_directories(
        create_literal_df(spark, roots, schema), recursive=False
    )
    for level in range(1, _DISTRIBUTED_LISTING_LEVELS + 1):
        listing_df = expand_directories(
            _repartition_listing(listing_df),
            recursive=level == _DISTRIBUTED_LISTING_LEVELS,
        )
    return listing_df.drop("unopened").dropDuplicates(["store", "location"])


def with_content(listing_df: DataFrame) -> DataFrame:
    """Read each listed file once and add its bytes as ``content``, which is null for unreadable files."""

    def read_file(filesystem_cache: dict, store: str, location: str) -> bytes | None:
        filesystem, root = filesystem_cache.get(store) or filesystem_cache.setdefault(
            store, fs.FileSystem.from_uri(store)
        )
        try:
            with filesystem.open_input_stream(
                root.rstrip("/") + location, compression=None
            ) as file:
                return b"".join(iter(lambda: file.read(1 << 16), b""))
        except OSError:
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache = {}
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, file_ref in enumerate(
                zip(batch["store"].to_pylist(), batch["location"].to_pylist()), 1
            ):
                contents.append(read_file(filesystem_cache, *file_ref))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or files_read == batch.num_rows:
                    batch_slice = batch.slice(files_read - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return _repartition_listing(listing_df).mapInArrow(
        read_batches, f"{listing_df.schema.toDDL()}, content binary"
    )


def _repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition to a fixed count to prevent AQE coalescing: listing rows are small but expensive to process."""
    return listing_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession), col("location")
    )


def _split_uri(uri: str) -> tuple[str, str]:
    scheme, authority, location = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/", location
