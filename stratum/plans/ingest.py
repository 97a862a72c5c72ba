"""Bronze ingestion of landed files, driven by a load manifest.

A manifest lists the files of one load (``path``, ``source_file``,
``ingested_at``, ``run_id``); see ``stratum.sources.landing``. Readers keep
every line: nothing is typed, trimmed, deduplicated or dropped, except the
preamble and header lines of delimited files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources import delimited as D
from stratum.sources import landing as L
from stratum.sources import writers as W

QUOTE_BRONZE_COLUMNS = ["content", "_ingested_at", "_source_file", "_dag_run_id", "year", "_ingested_date"]


def load_quote_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Bronze quote rows of every landed quote file: one row per line."""
    return L.bronze_quote_rows(L.lines_with_manifest(spark, manifest))


def write_quote_bronze(df: DataFrame, bronze_root: str) -> None:
    """Write snapshots partitioned by year and snapshot label. Older
    snapshots stay; a rerun with the same load time replaces its own
    partition, so loading a file twice gives its rows once."""
    W.write_partitions(df.select(*QUOTE_BRONZE_COLUMNS), bronze_root, ["year", "_ingested_date"])


def read_quote_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The bronze quote table, partition columns typed explicitly."""
    df = (
        spark.read.option("basePath", bronze_root)
        .schema("content string, _ingested_at timestamp, _source_file string, _dag_run_id string, year int, _ingested_date string")
        .parquet(bronze_root)
    )
    return df.select(*QUOTE_BRONZE_COLUMNS)


def _file_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines and SHA-256 of files whose lines arrive in order, each with its
    line feed. A file's last line feed counts only if its size has room for it."""
    path, size = None, 0
    lines = taken = 0
    digest = hashlib.sha256()

    def finished() -> pa.RecordBatch:
        if taken == size:
            digest.update(b"\n")
        return pa.RecordBatch.from_pydict({"_path": [path], "lines": [lines], "bytes": [size], "sha256": [digest.hexdigest()]})

    for batch in batches:
        paths, content = batch.column("_path"), batch.column("line")
        ends = np.frombuffer(content.buffers()[1], np.int32)[content.offset : content.offset + len(content) + 1]
        start = 0
        for run in pc.run_end_encode(paths).run_ends.to_pylist() if len(batch) else ():
            if paths[start].as_py() != path:
                if path is not None:
                    yield finished()
                path, size, lines, taken, digest = paths[start].as_py(), batch.column("size")[start].as_py(), 0, 0, hashlib.sha256()
            elif lines:
                digest.update(b"\n")
            # The lines lie one after another in memory; the last line feed waits.
            digest.update(memoryview(content.buffers()[2])[ends[start] : ends[run] - 1])
            lines, taken, start = lines + run - start, taken + int(ends[run] - ends[start]), run
    if path is not None:
        yield finished()


def file_manifest(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Per landed file: lines, byte size, first 16 hex digits of its SHA-256
    and load time, plus a total row.

    A digest needs a file's bytes in order, so each file passes one task, line
    by line from a sorted shuffle: a file of any size takes the same memory.
    """
    scanned = spark.read.option("lineSep", "\n").text(L.manifest_paths(manifest)).select(
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
        L.same_spelling(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    ordered = scanned.repartition("_path").sortWithinPartitions("_path", "_block", "_id")
    digests = ordered.select("_path", "size", "line").mapInArrow(_file_digests, "_path string, lines bigint, bytes bigint, sha256 string")
    m = manifest.select(
        L.same_spelling(F.col("path")).alias("_path"),
        F.col("source_file").alias("source_file"),
        F.date_format("ingested_at", "yyyy-MM-dd_HH-mm-ss").alias("ingested_date"),
        F.col("ingested_at").alias("modified"),
    )
    # An empty file has no line.
    per_file = m.join(digests, "_path", "left").select(
        "source_file",
        "ingested_date",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.substring(F.coalesce("sha256", F.sha2(F.lit(b""), 256)), 1, 16).alias("sha256_16"),
        "modified",
    )
    total = per_file.agg(
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("string").alias("ingested_date"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.lit(None).cast("string").alias("sha256_16"),
        F.max("modified").alias("modified"),
    )
    return per_file.unionByName(total)


FLIGHT_BRONZE_COLUMNS = [*D.FLIGHT_HEADERS.values(), "_arquivo_origem", "_ingerido_em"]


def _delimited(spark: SparkSession, manifest: DataFrame, headers, quoted: bool, encoding: str = "UTF-8") -> DataFrame:
    lines = L.lines_with_manifest(spark, manifest, encoding)
    rows = D.parse_with_header(lines, headers, quoted=quoted)
    return rows.withColumnRenamed("_source_file", "_arquivo_origem").withColumnRenamed("_ingested_at", "_ingerido_em")


def ingest_flight_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Monthly flight CSVs (UTF-8 with BOM, quoted, ``;``) as bronze text
    columns with source file and load time. Fails naming every missing
    required header."""
    return _delimited(spark, manifest, D.FLIGHT_HEADERS, quoted=True).select(*FLIGHT_BRONZE_COLUMNS)


AIRPORT_BRONZE_COLUMNS = [*D.AIRPORT_HEADERS.values(), "_ingerido_em"]


def ingest_airport_registry(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The aerodrome registry (ISO-8859-1, unquoted because ``"`` marks
    seconds in coordinates) with its eleven columns as text."""
    return _delimited(spark, manifest, D.AIRPORT_HEADERS, quoted=False, encoding="ISO-8859-1").select(*AIRPORT_BRONZE_COLUMNS)


CARRIER_BRONZE_COLUMNS = [*D.CARRIER_HEADERS.values(), "_arquivo_origem", "_ingerido_em"]


def ingest_carrier_registry(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One carrier registry file (UTF-8 with BOM, quoted) as bronze text."""
    return _delimited(spark, manifest, D.CARRIER_HEADERS, quoted=True).select(*CARRIER_BRONZE_COLUMNS)


def scan_csv_inferred(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """A comma CSV with a header and inferred column types, exposed to SQL as
    a temporary view. Inference reads the data once more; prefer a declared
    schema for recurring loads."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)
