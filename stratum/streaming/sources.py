"""Append-only file sources of bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_BRONZE_SCHEMA = (
    "icao_empresa string, numero_voo string, codigo_di string, codigo_tipo_linha string, icao_origem string, "
    "icao_destino string, partida_prevista string, partida_real string, chegada_prevista string, chegada_real string, "
    "situacao_voo string, codigo_justificativa string, _arquivo_origem string, _ingerido_em timestamp"
)

QUOTE_BRONZE_SCHEMA = (
    "content string, _ingested_at timestamp, _source_file string, _dag_run_id string, year int, "
    "_ingested_date string, line_no bigint"
)


def parquet_stream(spark: SparkSession, source_dir: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing below ``source_dir`` (any depth), as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def flight_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, source_dir, FLIGHT_BRONZE_SCHEMA, max_files_per_trigger)


def quote_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, source_dir, QUOTE_BRONZE_SCHEMA, max_files_per_trigger)
