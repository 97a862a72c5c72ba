"""Continuous quarantine: each arriving flight row is typed, flagged against
fixed registries and judged alone; failing rows are appended to the
quarantine table.

The registries join the stream as static sides (one row per usable code);
the file sink with a checkpoint commits each micro-batch exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators import contract as K
from stratum.operators import flights as FL
from stratum.streaming.sources import flight_stream


def start_quarantine_stream(
    spark: SparkSession,
    source_dir: str,
    airports: DataFrame,
    carriers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    clock: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``clock`` stamps the run's logical time (else each
    micro-batch's processing time)."""
    run_at = F.lit(clock).cast("timestamp") if clock else F.current_timestamp()
    rows = flight_stream(spark, source_dir, max_files_per_trigger)
    flagged = K.flag_references(FL.silver_flights(rows, run_at), airports, carriers)
    failing = K.quarantine(flagged, run_at)
    writer = failing.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def read_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The quarantine table written by the stream (committed files only)."""
    return spark.read.parquet(sink_dir)
