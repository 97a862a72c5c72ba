"""Running per-carrier flight and on-time counts over a flight stream.

Repeats are counted once: the stream drops rows whose flight identity (six
codes, four times and the status) was already seen. Every counted attribute
(carrier, on-time verdict) is a function of that identity, so the counts are
the same whichever copy of a flight is kept, including an earlier-loaded copy
that arrives after a later one.

The aggregate is kept in the state store; each micro-batch writes the full
table under its own batch folder, so a replayed batch rewrites its folder and
readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stratum.functions.numeric import rounded_percent
from stratum.operators import flights as FL
from stratum.operators import modeling as M
from stratum.streaming.sources import flight_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def carrier_names(carriers: DataFrame) -> DataFrame:
    """One preferred name per usable carrier code (a static lookup)."""
    return M.preferred_carriers(carriers).select(F.col("icao").alias("_c_icao"), F.col("razao_social").alias("_c_name"))


def counted_flights(rows: DataFrame, names: DataFrame) -> DataFrame:
    silver = FL.silver_flights(rows, F.lit(None).cast("timestamp"))
    unique = silver.dropDuplicates(M.DEDUPE_KEYS)
    dep, arr = F.col("atraso_partida_min"), F.col("atraso_chegada_min")
    masked = ~(M._outside(dep) | M._outside(arr))
    on_time = F.when(masked, dep <= M.ON_TIME_MINUTES)
    j = unique.join(names, unique["icao_empresa"] == names["_c_icao"], "left")
    return j.select(
        F.coalesce(F.col("_c_name"), F.concat(F.lit("COMPANHIA NAO CADASTRADA ("), F.col("icao_empresa"), F.lit(")"))).alias(
            "nome_companhia"
        ),
        on_time.alias("partida_pontual"),
    )


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lies on the executors' disks, not in their
    heaps. A query keeps the store that was set when it started; the session's
    own setting is put back."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def start_punctuality_stream(
    spark: SparkSession,
    source_dir: str,
    carriers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    counted = counted_flights(flight_stream(spark, source_dir, max_files_per_trigger), carrier_names(carriers))
    agg = counted.groupBy("nome_companhia").agg(
        F.count(F.lit(1)).alias("voos"),
        F.count_if(F.col("partida_pontual") == F.lit(True)).alias("pontuais"),
        F.count("partida_pontual").alias("medidos"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/_batch={batch_id}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # Repeats may arrive at any time, so every identity stays in the state.
    return start_with_disk_state(spark, writer)


def read_punctuality(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest committed per-carrier counts with the on-time share."""
    table = spark.read.parquet(sink_dir)
    newest = table.agg(F.max("_batch")).scalar()
    return table.filter(F.col("_batch") == newest).select(
        "nome_companhia",
        F.col("voos").cast("bigint"),
        F.col("pontuais").cast("bigint"),
        F.col("medidos").cast("bigint"),
        rounded_percent(F.col("pontuais"), F.col("medidos")).alias("pct_pontuais"),
    )
