"""Reader for the raw text archive."""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.folders import HADOOP_S3_SCHEME_PATTERN
from logweir.operators.joins import Lookup
from logweir.session import configure


def read_archive(
    spark: SparkSession, archive_dir: str, by_day: bool = False
) -> DataFrame:
    """Return one row per archived line, with `value` and, for an archive partitioned by day, `receipt_day`.

    Lines are split on line feeds only; empty lines and carriage returns are preserved. Spark's text reader strips
    a leading byte order mark (BOM) from each file, but here the BOM is part of a payload. The first bytes of each
    file are therefore checked, and any stripped BOM is restored.
    """
    lines = configure(spark).read.text(archive_dir, lineSep="\n")
    bom_files = Lookup.store(_find_files_with_bom(spark, archive_dir))
    if bom_files.size:
        is_first_split = F.col("_metadata.file_block_start") == 0
        lines = lines.withColumn(
            "path", F.when(is_first_split, F.col("_metadata.file_path"))
        )
        bom_lines = bom_files.join(
            lines.withColumn("place", F.monotonically_increasing_id()), ["path"], "semi"
        )
        is_first_line = (
            F.row_number().over(Window.partitionBy("path").orderBy("place")) == 1
        )
        bom_prefix = F.when(is_first_line, codecs.BOM_UTF8.decode()).otherwise("")
        restored_lines = bom_lines.withColumn(
            "value", F.concat(bom_prefix, "value")
        ).drop("place")
        lines = bom_files.join(lines, ["path"], "anti").unionByName(restored_lines)
    if not by_day:
        return lines.select("value")
    receipt_day = (
        F.col("receipt_day") if "receipt_day" in lines.columns else F.lit(None)
    )
    return lines.select("value", receipt_day.cast("date").alias("receipt_day"))


def _find_files_with_bom(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the `path` of each file that starts with a UTF-8 BOM."""

    def starts_with_bom(uri: str) -> bool:
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_stream(path) as file:
            return file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

    def filter_bom_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["path"]).filter(
                list(map(starts_with_bom, batch["uri"].to_pylist()))
            )

    paths = (
        spark.read.format("binaryFile")
        .load(archive_dir)
        .select(F.col("_metadata.file_path").alias("path"))
    )
    return paths.withColumn(
        "uri", F.regexp_replace("path", HADOOP_S3_SCHEME_PATTERN, "s3:")
    ).mapInArrow(filter_bom_files, paths.schema)
