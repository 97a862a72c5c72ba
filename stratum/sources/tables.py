"""Named Parquet input tables.

A tables folder holds one ``<name>.parquet`` per table. Readers select only
the columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTE_LINES = "quote_lines"
FLIGHT_RECORDS = "flight_records"
FLIGHT_RELOADS = "flight_reloads"
AIRPORT_REGISTRY = "airport_registry"
NATIONAL_CARRIERS = "national_carriers"
FOREIGN_CARRIERS = "foreign_carriers"
FLIGHT_CODES = "flight_codes"
RUN_EVENTS = "run_events"
COLUMN_DOCS = "column_docs"
TABLE_TAGS = "table_tags"
LINEAGE_EVENTS = "lineage_events"


# Declared schemas of the input tables: reading with them skips schema
# inference from file footers and keeps codes as text whatever they look like.
SCHEMAS = {
    QUOTE_LINES: "content STRING, _ingested_at TIMESTAMP, _source_file STRING, _dag_run_id STRING, year INT, "
    "_ingested_date STRING, line_no BIGINT",
    FLIGHT_RECORDS: "icao_empresa STRING, numero_voo STRING, codigo_di STRING, codigo_tipo_linha STRING, icao_origem STRING, "
    "icao_destino STRING, partida_prevista STRING, partida_real STRING, chegada_prevista STRING, chegada_real STRING, "
    "situacao_voo STRING, codigo_justificativa STRING, _arquivo_origem STRING, _ingerido_em TIMESTAMP",
    AIRPORT_REGISTRY: "icao STRING, ciad STRING, nome STRING, municipio STRING, uf STRING, municipio_servido STRING, "
    "uf_servido STRING, latitude STRING, longitude STRING, altitude STRING, situacao STRING, _ingerido_em TIMESTAMP",
    NATIONAL_CARRIERS: "icao STRING, sigla_iata STRING, razao_social STRING, servico STRING, cidade STRING, uf STRING, "
    "situacao STRING, _arquivo_origem STRING, _ingerido_em TIMESTAMP",
    FOREIGN_CARRIERS: "icao STRING, sigla_iata STRING, razao_social STRING, servico STRING, cidade STRING, uf STRING, "
    "situacao STRING, _arquivo_origem STRING, _ingerido_em TIMESTAMP",
    FLIGHT_CODES: "dominio STRING, codigo STRING, descricao STRING",
    RUN_EVENTS: "id STRING, origin STRUCT<pipeline_id: STRING, update_id: STRING, flow_name: STRING>, timestamp TIMESTAMP, "
    "event_type STRING, level STRING, details STRING",
    COLUMN_DOCS: "table_catalog STRING, table_schema STRING, table_name STRING, column_name STRING, ordinal_position BIGINT, "
    "data_type STRING, comment STRING",
    TABLE_TAGS: "catalog_name STRING, schema_name STRING, table_name STRING, tag_name STRING, tag_value STRING",
    LINEAGE_EVENTS: "source_table_full_name STRING, target_table_full_name STRING, event_date DATE, event_time TIMESTAMP, "
    "entity_type STRING",
}
SCHEMAS[FLIGHT_RELOADS] = SCHEMAS[FLIGHT_RECORDS]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))
