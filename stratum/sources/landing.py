"""Landed raw files: line scans joined to a load manifest.

A load manifest is a small DataFrame with one row per landed file:
``path`` (as Spark lists it), ``source_file`` (the name to record),
``ingested_at`` (load time) and ``run_id``. It is bounded by the number of
files in a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "path string, source_file string, ingested_at timestamp, run_id string"


def scan_lines(spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """One row per line (``content``) with the file it came from (``_path``)
    and the start offset of its split (``_block``, 0 for a file's first split).

    Lines split on LF only, so a carriage return before it stays in the
    content. UTF-8 files use the text source; other encodings use the CSV
    source as a charset-aware line reader (no separator, no quoting).
    """
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        df = spark.read.option("lineSep", "\n").text(list(paths))
        lines = df.select(
            F.col("value").alias("content"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    else:
        df = (
            spark.read.option("encoding", encoding)
            .option("sep", "\u0000")
            .option("quote", "")
            .option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", None)
            .option("emptyValue", "")
            .schema("content string")
            .csv(list(paths))
        )
        lines = df.select(
            F.coalesce(F.col("content"), F.lit("")).alias("content"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    return lines


def manifest_paths(manifest: DataFrame) -> list[str]:
    """Paths of a load manifest (one per file: a bounded list)."""
    return [r["path"] for r in manifest.select("path").distinct().collect()]


def same_spelling(path: Column) -> Column:
    """A path with one slash after its scheme; a bare path is a local file."""
    return F.regexp_replace(F.regexp_replace(path, "^/+", "file:/"), "^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def lines_with_manifest(spark: SparkSession, manifest: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Lines of every manifest file with its recorded name, load time and run.
    A line of a file that the manifest does not list is an error."""
    # Numbered in the scan: consecutive within a split of a file.
    lines = scan_lines(spark, manifest_paths(manifest), encoding).withColumn("_line", F.monotonically_increasing_id())
    m = manifest.select(
        same_spelling(F.col("path")).alias("_listed"),
        F.col("source_file").alias("_source_file"),
        F.col("ingested_at").alias("_ingested_at"),
        F.col("run_id").alias("_dag_run_id"),
    )
    # One row per file: the lines stay where they are read.
    found = lines.join(F.broadcast(m), same_spelling(F.col("_path")) == F.col("_listed"), "left")
    unknown = F.raise_error(F.concat(F.lit("no manifest row for "), F.col("_path"))).cast("string")
    return found.withColumn("_source_file", F.when(F.col("_listed").isNull(), unknown).otherwise(F.col("_source_file"))).drop("_listed")


def file_name(path_col: str = "_source_file"):
    """Last segment of a path."""
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def bronze_quote_rows(lines: DataFrame) -> DataFrame:
    """Untyped bronze quote lines: content, load time, source file, run id,
    year taken from a ``COTAHIST_A<yyyy>`` file name (NULL otherwise) and the
    snapshot label ``yyyy-MM-dd_HH-mm-ss`` of the load time in the session
    time zone (UTC in every session this package builds)."""
    year = F.regexp_extract(file_name(), r"COTAHIST_A(\d{4})", 1).try_cast("int")
    return lines.select(
        "content",
        "_ingested_at",
        "_source_file",
        "_dag_run_id",
        year.alias("year"),
        F.date_format(F.col("_ingested_at"), "yyyy-MM-dd_HH-mm-ss").alias("_ingested_date"),
    )
