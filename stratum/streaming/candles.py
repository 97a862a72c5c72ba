"""Candles kept current as quote lines arrive, in any order.

For every file year the stream keeps the lines that decide its quotes: one per
quote of the newest snapshot. Each micro-batch (``foreachBatch``):

1. merges its lines into the kept lines of the years it touches and writes them
   as a new version ``lines/year=<Y>/version=<id>``, so an older snapshot or an
   older repeat arriving late cannot override a newer one;
2. writes those years' daily candles as ``daily/year=<Y>/version=<id>`` and
   records the version of every touched year (a year that no longer yields
   candles gets an empty version).

A batch that is replayed after a restart starts from the versions before it and
writes the same ones again. The candle table is read as each year's newest
version of daily candles plus the monthly candles aggregated from them. Lines
that were superseded are never read again, however often a year is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators import candles as C
from stratum.operators import quotes as QU
from stratum.operators.alerts import ticker_alerts
from stratum.streaming.sources import QUOTE_BRONZE_SCHEMA, quote_stream

# Lines that one task sorts, about: some 600 bytes of memory each.
TASK_LINES = 100_000
# Most bytes of files in a scan's task. An opened file counts as 4 MB, so a task reads two files at most.
SCAN_BYTES = 8 << 20

CANDLE_OUTPUT = ["ticker", "timeframe", "time", "tipo_mercado", "open", "high", "low", "close", "volume_total"]


def _kept_lines(spark: SparkSession, state_dir: str, years: list[int], before: int) -> DataFrame | None:
    """The kept lines of ``years`` from their newest versions below ``before``."""
    if before == 0:
        return None
    versions = (
        spark.read.schema("year int, version bigint, _batch bigint").parquet(f"{state_dir}/versions")
        .filter((F.col("version") < before) & F.col("year").isin(*years))
        .groupBy("year")
        .agg(F.max("version").alias("version"))
        .collect()
    )
    # Named folders: superseded versions are not even listed.
    paths = [f"{state_dir}/lines/year={r['year']}/version={r['version']}" for r in versions]
    if not paths:
        return None
    return spark.read.option("basePath", f"{state_dir}/lines").schema(f"{QUOTE_BRONZE_SCHEMA}, version bigint").parquet(*paths).drop("version")


def _write_version(df: DataFrame, version: int, path: str) -> None:
    (
        df.withColumn("version", F.lit(version).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "version")
        .parquet(path)
    )


def _record_versions(spark: SparkSession, state_dir: str, years: list[int], version: int) -> None:
    rows = spark.createDataFrame([(y, version) for y in years], "year int, version bigint")
    rows.write.mode("overwrite").parquet(f"{state_dir}/versions/_batch={version}")


def merge_lines(lines: DataFrame, state_dir: str, years: list[int], version: int) -> None:
    """Merge new ``lines`` of ``years`` into the kept ones, rebuild the years'
    daily candles and record both as ``version``."""
    spark = lines.sparkSession
    new = lines.filter(F.col("year").isin(*years))
    kept = _kept_lines(spark, state_dir, years, version)
    _write_version(QU.deciding_lines(new if kept is None else new.unionByName(kept)), version, f"{state_dir}/lines")
    paths = [f"{state_dir}/lines/year={y}/version={version}" for y in years]
    merged = spark.read.option("basePath", f"{state_dir}/lines").schema(f"{QUOTE_BRONZE_SCHEMA}, version bigint").parquet(*paths)
    silver = QU.silver_quotes(QU.trade_records(merged), F.lit("stream"), F.lit(None), F.lit(None))
    daily = C.daily_candles(C.valid_quotes(silver), F.lit("stream"), F.lit(None), carry=["year"])
    _write_version(daily.select("year", *CANDLE_OUTPUT).repartition("year", "ticker"), version, f"{state_dir}/daily")
    _record_versions(spark, state_dir, years, version)


def _size_tasks(spark: SparkSession, lines: int, partitions: int) -> None:
    """Let tasks of about ``TASK_LINES`` lines share the next merge of ``lines``
    lines, ``partitions`` tasks at least. They also write the kept lines, so
    that the next merge finds small files."""
    spark.conf.set("spark.sql.shuffle.partitions", max(partitions, -(-lines // TASK_LINES)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)


def start_candle_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # File years of one batch: a handful of values.
        new = {r["year"]: r["count"] for r in batch.groupBy("year").count().collect() if r["year"] is not None}
        years = list(new)
        if years:
            # The batch's session is the stream's own copy: other jobs keep their settings.
            own = batch.sparkSession
            kept = _kept_lines(own, state_dir, years, batch_id)
            _size_tasks(own, sum(new.values()) + (0 if kept is None else kept.count()), partitions)
            merge_lines(batch, state_dir, years, batch_id)
        else:
            _record_versions(spark, state_dir, [], batch_id)

    lines = quote_stream(spark, source_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_candles(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily candles: each year's newest version."""
    versions = spark.read.parquet(f"{state_dir}/versions").groupBy("year").agg(F.max("version").alias("version"))
    daily_all = spark.read.schema(
        "ticker string, timeframe string, time date, tipo_mercado string, open decimal(18,2), high decimal(18,2), "
        "low decimal(18,2), close decimal(18,2), volume_total decimal(38,2), year int, version bigint"
    ).parquet(f"{state_dir}/daily")
    # One row per file year: broadcast into the semi-join that picks versions.
    return daily_all.join(F.broadcast(versions), ["year", "version"], "left_semi")


def read_candles(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily and monthly candles."""
    daily = read_daily_candles(spark, state_dir).withColumns(
        {"_ingested_at": F.lit(None).cast("timestamp"), "_dag_run_id": F.lit(None).cast("string")}
    )
    return C.all_candles(daily).select(*CANDLE_OUTPUT)


def read_ticker_alerts(spark: SparkSession, state_dir: str, silent_days: int = 10, falls: int = 5) -> DataFrame:
    """Alerts on tickers that stopped trading or keep falling, as of the lines
    that have arrived. Lines come in any order, and one line can end another
    ticker's gap or start it, so alerts follow from the current candles and
    those that later lines disprove are gone."""
    return ticker_alerts(read_daily_candles(spark, state_dir), silent_days, falls)
