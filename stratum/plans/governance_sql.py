"""Reference SQL (DuckDB dialect) for the profiling and catalog jobs."""

from stratum.plans.flights_sql import CARRIER_CTES, SILVER_CTES, rounded

SENTINEL_PROFILE_SQL = """
SELECT count(*) AS linhas,
  count(*) FILTER (WHERE partida_real IS NULL) AS partida_real_null,
  count(*) FILTER (WHERE partida_real = 'null') AS partida_real_texto_null,
  count(*) FILTER (WHERE partida_prevista = 'null') AS partida_prevista_texto_null,
  count(*) FILTER (WHERE contains(partida_prevista, '.')) AS com_fracao
FROM flight_records"""

_CAST_COLS = [
    "partida_prevista", "partida_real", "chegada_prevista", "chegada_real",
    "partida_prevista_data", "partida_real_data", "chegada_prevista_data", "chegada_real_data",
    "atraso_partida_min", "atraso_chegada_min", "minutos_recuperados", "codigo_justificativa",
]

CAST_COVERAGE_SQL = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, count(*) AS linhas, count({c}) AS nao_nulos FROM silver" for c in _CAST_COLS
)

RECONCILE_COUNTS_SQL = f"""WITH {SILVER_CTES},{CARRIER_CTES}
SELECT 'silver.vra' AS destino, (SELECT count(*) FROM flight_records) AS fonte_1, CAST(NULL AS BIGINT) AS fonte_2,
  (SELECT count(*) FROM flight_records) AS soma, (SELECT count(*) FROM silver) AS linhas_destino,
  (SELECT count(*) FROM silver) - (SELECT count(*) FROM flight_records) AS diferenca
UNION ALL
SELECT 'silver.empresas', (SELECT count(*) FROM national_carriers), (SELECT count(*) FROM foreign_carriers),
  (SELECT count(*) FROM national_carriers) + (SELECT count(*) FROM foreign_carriers), (SELECT count(*) FROM carriers),
  (SELECT count(*) FROM carriers) - (SELECT count(*) FROM national_carriers) - (SELECT count(*) FROM foreign_carriers)"""

_BRONZE_COLS = [
    "icao_empresa", "numero_voo", "codigo_di", "codigo_tipo_linha", "icao_origem", "icao_destino", "partida_prevista",
    "partida_real", "chegada_prevista", "chegada_real", "situacao_voo", "codigo_justificativa", "_arquivo_origem",
    "_ingerido_em",
]

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, '{'timestamp' if c == '_ingerido_em' else 'string'}' AS tipo, count({c}) AS nao_nulos, "
    f"count(*) - count({c}) AS nulos FROM flight_records"
    for c in _BRONZE_COLS
)


DUPLICATE_COUNT_SQL = """
SELECT count(*) AS linhas, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records)) AS duplicadas
FROM flight_records"""

ROWS_PER_FILE_SQL = "SELECT _arquivo_origem, count(*) AS linhas, max(_ingerido_em) AS ultima_carga FROM flight_records GROUP BY ALL"

KEY_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS cadastro, count(*) AS linhas, count(*) FILTER (WHERE icao IS NOT NULL AND icao <> '') AS com_codigo FROM {t}"
    for t in ("airport_registry", "national_carriers", "foreign_carriers")
)

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, count(*) AS linhas FROM {t}"
    for t in (
        "quote_lines", "flight_records", "airport_registry", "national_carriers", "foreign_carriers",
        "flight_codes", "run_events", "column_docs", "table_tags", "lineage_events",
    )
)

FILL_MISSING_CODES_SQL = "SELECT * REPLACE ('-1' AS codigo_di) FROM flight_records WHERE codigo_di IS NULL"

REGISTRY_LOOKUP_SQL = "SELECT * FROM airport_registry WHERE icao IN ('SBGR', 'SBSP', 'SBBR', 'SBGL', 'SBKP', 'SBCF')"

DOCUMENTATION_COVERAGE_SQL = f"""
SELECT table_schema, table_name, count(*) AS colunas,
  count(*) FILTER (WHERE comment IS NULL OR comment = '') AS sem_comentario,
  {rounded("count(*) - count(*) FILTER (WHERE comment IS NULL OR comment = '')", "count(*)", scale=1, factor=100)} AS pct_documentado
FROM column_docs WHERE table_schema IN ('silver', 'gold') GROUP BY ALL ORDER BY table_schema, table_name"""

TAG_REPORT_SQL = "SELECT table_name, tag_name, tag_value FROM table_tags WHERE schema_name = 'gold' ORDER BY table_name, tag_name"

LINEAGE_EDGES_SQL = """
SELECT DISTINCT CASE WHEN source_table_full_name IS NULL OR source_table_full_name = '' THEN '(arquivo no volume)'
                     ELSE source_table_full_name END AS origem,
  target_table_full_name AS destino
FROM lineage_events
WHERE starts_with(target_table_full_name, 'aerolake.') AND event_date >= DATE '2025-12-31' - INTERVAL 7 DAY
ORDER BY destino, origem"""

LINEAGE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CASE WHEN source_table_full_name IS NULL OR source_table_full_name = '' THEN '(arquivo no volume)'
                       ELSE source_table_full_name END AS o, target_table_full_name AS d
  FROM lineage_events WHERE target_table_full_name IS NOT NULL
),
n AS (SELECT count(*) AS k FROM (SELECT o FROM e UNION SELECT d FROM e)),
walk(destino, origem, saltos) AS (
  SELECT d, o, 1 FROM e
  UNION
  SELECT w.destino, e.o, w.saltos + 1 FROM walk w JOIN e ON e.d = w.origem WHERE w.saltos < (SELECT k FROM n)
)
SELECT destino, origem, CAST(min(saltos) AS INTEGER) AS saltos FROM walk GROUP BY ALL"""

EXPECTATION_REPORT_SQL = f"""
WITH latest AS (SELECT origin.update_id AS u FROM run_events ORDER BY timestamp DESC, origin.update_id DESC LIMIT 1),
p AS (SELECT details FROM run_events
      WHERE origin.update_id = (SELECT u FROM latest) AND event_type = 'flow_progress' AND json_valid(details)),
e AS (SELECT unnest(CAST(json_extract(details, '$.flow_progress.data_quality.expectations')
        AS STRUCT(name VARCHAR, dataset VARCHAR, passed_records BIGINT, failed_records BIGINT)[])) AS x FROM p)
SELECT x.name AS regra, x.dataset AS dataset, x.passed_records AS aprovadas, x.failed_records AS reprovadas,
  {rounded("x.failed_records", "x.passed_records + x.failed_records", factor=100)} AS pct_reprovado
FROM e ORDER BY reprovadas DESC NULLS LAST, regra, dataset"""
