"""Readers for log files that hosts have copied to shared storage.

Spark tracks whole files and does not pick up appended lines, so hosts ship only completed segments. Each has a
unique name and is moved atomically into its source directory. A name of the form
`<file id>@<epoch seconds>@<URL-encoded host>.log` preserves the source host and modification time across
copies and object stores. For any other name, the host is null and the file system's modification time is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.tags import SYSTEM_LOGS
from logweir.session import configure
from logweir.sources.tables import file_stream_reader

_SEGMENT_NAME_PATTERN = r"^(-?[0-9]+)@(-?[0-9]{1,11})@(.*)\.log(?:\.gz)?$"
# By default, a file stream skips files over a week older than the newest one, which would drop late-arriving copies.
UNLIMITED_FILE_AGE = "36500d"


def segment_name(file_id: Column, modified_at: Column, source_host: Column) -> Column:
    """Build the file name for a shipped log segment."""
    encoded_host = F.replace(F.url_encode(source_host), F.lit("*"), F.lit("%2A"))
    return F.concat(
        F.concat_ws("@", file_id, F.unix_seconds(modified_at), encoded_host),
        F.lit(".log"),
    )


def system_sources(root: str) -> dict[str, str]:
    """Return `{tag: directory}` for the four system logs. Copies of `/var/log/x` land in `<root>/var/log/x/`."""
    return {tag: root.rstrip("/") + path for path, tag in SYSTEM_LOGS.items()}


def read_log_files(
    spark: SparkSession,
    source_dir: str,
    tag: str,
    streaming: bool = False,
    max_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Read a source's segments as one row per line: `file_id, source_host, tag, line, modified_at`.

    Lines are split on line feeds only. A leading BOM is stripped, and invalid UTF-8 is replaced with U+FFFD.
    A stream tracks every segment's name in memory. With a `max_age` such as `30d`, segments that much older than
    the newest one are evicted from that cache and no longer ingested.
    """
    reader = (
        file_stream_reader(spark, maxFileAge=max_age)
        if streaming
        else configure(spark).read
    )
    return _add_file_metadata(reader.text(source_dir, lineSep="\n")).select(
        "file_id",
        "source_host",
        F.lit(tag).alias("tag"),
        F.make_valid_utf8("value").alias("line"),
        "modified_at",
    )


def merge_sources(*sources: DataFrame) -> DataFrame:
    """Union tagged sources by column name, without deduplicating."""
    if not sources:
        raise ValueError("at least one source is needed")
    return reduce(DataFrame.unionByName, sources)


def read_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    streaming: bool = False,
    max_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Read and union the sources in a `{tag: directory}` mapping."""
    return merge_sources(
        *(
            read_log_files(spark, path, tag, streaming, max_age)
            for tag, path in sources.items()
        )
    )


def read_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under `<root>/var/log/*/` as one binary row, matching the `log_files` table schema.

    If the file name contains no ID, `file_id` falls back to a hash of the path.
    """
    files = (
        configure(spark).read.format("binaryFile").load(f"{root.rstrip('/')}/var/log/*")
    )
    file_path = F.regexp_extract("path", "(/var/log/[^/]+)/[^/]+$", 1).alias(
        "file_path"
    )
    file_id = F.coalesce("file_id", F.xxhash64("path")).alias("file_id")
    return _add_file_metadata(files).select(
        file_id, "source_host", file_path, "modified_at", "content"
    )


def _add_file_metadata(files: DataFrame) -> DataFrame:
    """Add `file_id`, `source_host` and `modified_at` to the rows of a file scan."""
    file_name = F.col("_metadata.file_name")
    file_id, seconds, encoded_host = (
        F.regexp_extract(file_name, _SEGMENT_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    file_mtime = F.unix_seconds("_metadata.file_modification_time")
    return files.withColumns(
        {
            "file_id": file_id.try_cast("bigint"),
            # Decode twice: Spark URL-encodes file names, and the host in the name is already encoded.
            "source_host": F.when(
                file_id != "", F.try_url_decode(F.try_url_decode(encoded_host))
            ),
            "modified_at": F.timestamp_seconds(
                F.coalesce(seconds.try_cast("bigint"), file_mtime)
            ),
        }
    )
