"""Departure delay per airport over the last hours, from a flight stream.

Windows slide over the actual departure. Repeated rows count once, and rows may
arrive in any order, so flight identities and windows stay in the state store,
on the executors' disks. Each micro-batch writes the whole view under its own
batch folder, so a replayed batch rewrites its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions.numeric import rounded_mean, rounded_percent
from stratum.operators import flights as FL
from stratum.operators import modeling as M
from stratum.streaming.punctuality import start_with_disk_state
from stratum.streaming.sources import flight_stream


def windowed_delays(rows: DataFrame, hours: int = 3, every: int = 1) -> DataFrame:
    """Per origin and window of ``hours`` hours, one starting ``every`` hours:
    flights, the sum of their delays and those late. Flights without a
    plausible delay take no part."""
    flights = FL.silver_flights(rows, F.lit(None).cast("timestamp")).dropDuplicates(M.DEDUPE_KEYS)
    left, arrived = F.col("atraso_partida_min"), F.col("atraso_chegada_min")
    measured = flights.filter(F.col("icao_origem").isNotNull() & left.isNotNull() & ~(M._outside(left) | M._outside(arrived)))
    return measured.groupBy("icao_origem", F.window("partida_real", f"{hours} hours", f"{every} hours").alias("_window")).agg(
        F.count("*").alias("voos"), F.sum(left).alias("_sum"), F.count_if(left > M.ON_TIME_MINUTES).alias("_late")
    )


def start_delay_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    view = windowed_delays(flight_stream(spark, source_dir, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/_batch={batch_id}")

    writer = view.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return start_with_disk_state(spark, writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute"))


def read_delays(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest view: one row per airport and window with a flight."""
    view = spark.read.parquet(sink_dir)
    return view.filter(F.col("_batch") == view.agg(F.max("_batch")).scalar()).select(
        "icao_origem", F.col("_window.start").alias("inicio"), F.col("_window.end").alias("fim"), "voos",
        rounded_mean("_sum", "voos").alias("atraso_medio_min"), rounded_percent("_late", "voos").alias("pct_atrasados"),
    )
