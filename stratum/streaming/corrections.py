"""Flights whose status or actual times a later load corrects, as the first and
the later loads of monthly files stream in.

The two streams are joined on the flight. Either side may come first, however
far apart, so both are kept in the state store, on the executors' disks. The
file sink commits every micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators import flights as FL
from stratum.streaming.punctuality import start_with_disk_state
from stratum.streaming.sources import flight_stream

FLIGHT = ["_arquivo_origem", "icao_empresa", "numero_voo", "icao_origem", "icao_destino", "partida_prevista"]
# What a later load may correct, and the names it has in the result.
CORRECTED = {"situacao_voo": "situacao", "partida_real": "partida_real", "chegada_real": "chegada_real"}


def matched_corrections(first: DataFrame, later: DataFrame) -> DataFrame:
    """Pairs of rows of one flight, the second loaded later, that differ in the
    status or an actual time. NULLs are equal; a flight without a schedule
    matches nothing."""

    def side(rows: DataFrame, name: str) -> DataFrame:
        columns = [F.col(c).alias(f"_{name}_{c}") for c in FLIGHT]
        values = [F.col(c).alias(f"{short}_{name}") for c, short in CORRECTED.items()]
        return FL.typed_flights(rows).filter("partida_prevista is not null").select(*columns, F.col("_ingerido_em").alias(f"carregado_{name}"), *values)

    same = F.col("carregado_antes") < F.col("carregado_depois")
    for c in FLIGHT:
        same = same & F.col(f"_antes_{c}").eqNullSafe(F.col(f"_depois_{c}"))
    unchanged = F.lit(True)
    for short in CORRECTED.values():
        unchanged = unchanged & F.col(f"{short}_antes").eqNullSafe(F.col(f"{short}_depois"))
    return side(first, "antes").join(side(later, "depois"), same & ~unchanged).select(
        *[F.col(f"_antes_{c}").alias(c) for c in FLIGHT], "carregado_antes", "carregado_depois",
        *[f"{short}_{name}" for short in CORRECTED.values() for name in ("antes", "depois")],
    )


def start_correction_stream(
    spark: SparkSession, first_dir: str, later_dir: str, sink_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    found = matched_corrections(flight_stream(spark, first_dir, max_files_per_trigger), flight_stream(spark, later_dir, max_files_per_trigger))
    writer = found.writeStream.format("parquet").outputMode("append").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    return start_with_disk_state(spark, writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute"))


def read_corrections(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every distinct correction; repeated rows of a flight add nothing."""
    return spark.read.parquet(sink_dir).distinct()
