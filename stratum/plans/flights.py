"""Flight jobs: silver mirror, contract, quarantine, gold model and reports.

Every job reads the input tables of a folder: ``flight_records`` (bronze
flights, every field text), ``airport_registry``, ``national_carriers``,
``foreign_carriers`` and ``flight_codes``.

The run's clock (``_transformado_em``, ``_quarentenado_em``,
``_processado_em``) defaults to the newest load time of the input flights, so
a rerun over the same inputs yields identical tables; pass ``clock`` to stamp
a wall-clock time instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import contract as K
from stratum.operators import flights as FL
from stratum.operators import ground as G
from stratum.operators import modeling as M
from stratum.operators import reloads as RL
from stratum.operators import reports as R
from stratum.session import has_shared_dir, materialize, new_work_dir
from stratum.sources.tables import (
    AIRPORT_REGISTRY,
    FLIGHT_CODES,
    FLIGHT_RECORDS,
    FLIGHT_RELOADS,
    FOREIGN_CARRIERS,
    NATIONAL_CARRIERS,
    read_table,
)
from stratum.sources.writers import refresh_table


def run_clock(bronze: DataFrame, clock: dt.datetime | None = None) -> Column:
    """The run's logical time: the given clock, else the newest load time."""
    if clock is not None:
        return F.lit(clock).cast("timestamp")
    return bronze.agg(F.max("_ingerido_em")).scalar()


def bronze_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLIGHT_RECORDS)


def silver_mirror(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    bronze = bronze_flights(spark, tables_dir)
    return FL.silver_flights(bronze, run_clock(bronze, clock))


def carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.unify_carriers(read_table(spark, tables_dir, NATIONAL_CARRIERS), read_table(spark, tables_dir, FOREIGN_CARRIERS))


def flight_silver_mirror(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Typed bronze flights: parsed times, date and hour parts, delay minutes;
    one row per bronze row."""
    return silver_mirror(spark, tables_dir, clock)


def carrier_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National and foreign carrier registries in one table, tagged by source."""
    return carriers(spark, tables_dir)


def airport_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed airport registry: numeric altitude, renamed columns."""
    return FL.type_airports(read_table(spark, tables_dir, AIRPORT_REGISTRY))


def flight_reference_flags(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Silver flights flagged for registered carrier, origin and destination."""
    return K.flag_references(
        silver_mirror(spark, tables_dir, clock), read_table(spark, tables_dir, AIRPORT_REGISTRY), carriers(spark, tables_dir)
    )


def flight_contract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing and failing each of the nine contract rules."""
    return K.audit(flight_reference_flags(spark, tables_dir))


def flight_quarantine(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Flights failing any contract rule, with every failed rule named."""
    bronze = bronze_flights(spark, tables_dir)
    flagged = flight_reference_flags(spark, tables_dir, clock)
    return K.quarantine(flagged, run_clock(bronze, clock))


def quarantine_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined flights per failed rule, all nine rules listed."""
    return K.quarantine_by_rule(flight_quarantine(spark, tables_dir))


def airport_dimension(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """One row per airport code seen in flights, enriched from the registry."""
    bronze = bronze_flights(spark, tables_dir)
    return M.airport_dimension(bronze, read_table(spark, tables_dir, AIRPORT_REGISTRY), run_clock(bronze, clock))


def wide_of(spark: SparkSession, tables_dir: str, silver: DataFrame) -> DataFrame:
    """The wide flight table of given silver flights."""
    made = M.flight_fact(silver, carriers(spark, tables_dir), read_table(spark, tables_dir, FLIGHT_CODES), F.lit(None))
    return M.wide_table(made, read_table(spark, tables_dir, AIRPORT_REGISTRY))


def fact(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    bronze = bronze_flights(spark, tables_dir)
    silver = FL.silver_flights(bronze, run_clock(bronze, clock))
    return M.flight_fact(silver, carriers(spark, tables_dir), read_table(spark, tables_dir, FLIGHT_CODES), run_clock(bronze, clock))


def wide(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    return M.wide_table(fact(spark, tables_dir, clock), read_table(spark, tables_dir, AIRPORT_REGISTRY))


def flight_fact(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Deduplicated flights with masked metrics, flags, labels and calendar."""
    return fact(spark, tables_dir, clock)


def flight_wide_table(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """The flight fact with airport attributes at both ends."""
    return wide(spark, tables_dir, clock)


def delay_by_airport(spark: SparkSession, tables_dir: str, min_n: int = 5000, k: int = 10) -> DataFrame:
    """Brazilian origin airports ranked by share of late departures."""
    return R.delay_by_airport(wide(spark, tables_dir), min_n, k)


def delay_by_route(spark: SparkSession, tables_dir: str, min_n: int = 2000, k: int = 10) -> DataFrame:
    """Domestic routes ranked by mean departure delay."""
    return R.delay_by_route(wide(spark, tables_dir), min_n, k)


def delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean delay and share late per scheduled departure hour."""
    return R.delay_by_hour(wide(spark, tables_dir))


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean delay and share late per weekday of departure."""
    return R.delay_by_weekday(wide(spark, tables_dir))


def delay_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic, international and unclassified flights compared."""
    return R.delay_by_scope(wide(spark, tables_dir))


def carrier_scorecard(spark: SparkSession, tables_dir: str, min_n: int = 10000) -> DataFrame:
    """Carriers with enough flights: share cancelled, on time, mean delay."""
    return R.carrier_scorecard(wide(spark, tables_dir), min_n)


def monthly_punctuality_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's monthly flights, share cancelled and share on time."""
    return R.monthly_punctuality_by_carrier(wide(spark, tables_dir))


def airport_traffic_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, cancellations and share late per origin and month."""
    return R.airport_traffic_by_month(wide(spark, tables_dir))


def scope_gap_by_airport(spark: SparkSession, tables_dir: str, min_n: int = 2000, k: int = 10) -> DataFrame:
    """Brazilian airports ranked by international minus domestic mean delay."""
    return R.scope_gap_by_airport(wide(spark, tables_dir), min_n, k)


def recovery_by_carrier(spark: SparkSession, tables_dir: str, min_n: int = 10000) -> DataFrame:
    """Carriers ranked by mean minutes recovered in flight."""
    return R.recovery_by_carrier(wide(spark, tables_dir), min_n)


def recovery_by_route(spark: SparkSession, tables_dir: str, min_n: int = 2000, k: int = 10) -> DataFrame:
    """Routes that recover the least time in flight."""
    return R.recovery_by_route(wide(spark, tables_dir), min_n, k)


def recovery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among flights that recovered time, how many still arrived late."""
    return R.recovery_outcomes(wide(spark, tables_dir))


def unmeasured_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and flights without an on-time verdict per status."""
    return R.unmeasured_by_status(wide(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile departure delay per origin."""
    return R.delay_quantiles(fact(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct routes each carrier flies."""
    return R.distinct_routes(wide(spark, tables_dir))


def cancellations_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per carrier and reason code, repeats included."""
    s = silver_mirror(spark, tables_dir)
    return s.filter(F.col("situacao_voo") == FL.CANCELLED).groupBy("icao_empresa", "codigo_justificativa").agg(
        F.count(F.lit(1)).alias("voos")
    )


FILE_MONTH_PATTERN = r"^voos_(\d{4})_(\d{2})\.csv$"


def late_reported_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights reported in a monthly file of another month than their
    scheduled departure, per file and scheduled month."""
    s = silver_mirror(spark, tables_dir).filter(F.col("partida_prevista").isNotNull())
    f = F.col("_arquivo_origem")
    file_month = F.concat(F.regexp_extract(f, FILE_MONTH_PATTERN, 1), F.lit("-"), F.regexp_extract(f, FILE_MONTH_PATTERN, 2))
    planned = F.date_format("partida_prevista", "yyyy-MM")
    rows = s.filter(f.rlike(FILE_MONTH_PATTERN) & (planned != file_month))
    return rows.groupBy("_arquivo_origem", planned.alias("mes_previsto")).agg(F.count(F.lit(1)).alias("voos"))


def flight_dedupe_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: silver rows, rows the fact keeps, rows removed."""
    s = silver_mirror(spark, tables_dir)
    rows = s.groupBy("_arquivo_origem").agg(F.count(F.lit(1)).alias("linhas"))
    kept = M.dedupe_flights(s).groupBy("_arquivo_origem").agg(F.count(F.lit(1)).alias("mantidas"))
    return rows.join(kept, "_arquivo_origem", "left").select(
        "_arquivo_origem",
        "linhas",
        F.coalesce("mantidas", F.lit(0)).cast("bigint").alias("mantidas"),
        (F.col("linhas") - F.coalesce("mantidas", F.lit(0))).cast("bigint").alias("removidas"),
    )


def carrier_registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes registered more than once, with the row the fact uses."""
    c = carriers(spark, tables_dir).filter(FL.usable_code(F.col("icao")))
    active = F.col("situacao") == "ATIVA"
    pick = F.min(
        F.struct(F.when(active, 0).otherwise(1), F.col("razao_social").isNull(), F.col("razao_social"),
                 F.col("origem_cadastro"), F.col("situacao"))
    )
    return (
        c.groupBy("icao")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(active).alias("ativas"),
            F.count_distinct("razao_social").alias("nomes"),
            pick.alias("_pick"),
        )
        .filter(F.col("linhas") >= 2)
        .select("icao", "linhas", "ativas", F.col("nomes").cast("bigint"), F.col("_pick.razao_social").alias("escolhido"))
    )


def delay_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scheduled flight scored with its risk of a late departure by a
    model learned from carrier, route, hour and weekday."""
    from stratum.operators import risk

    features = risk.risk_features(wide(spark, tables_dir))
    model = risk.fit_delay_risk(features)
    return risk.score_delay_risk(model, features)


def carrier_route_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of the flights on every route it flies."""
    return R.carrier_route_share(wide(spark, tables_dir))


def all_loads(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """The typed flights of the first loads and of every later reload."""
    rows = bronze_flights(spark, tables_dir).unionByName(read_table(spark, tables_dir, FLIGHT_RELOADS))
    return FL.silver_flights(rows, run_clock(rows, clock))


def flight_reload_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver flights with later loads merged in: the newest load of each
    flight wins."""
    return RL.newest_loads(all_loads(spark, tables_dir))


def flight_reload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times and statuses that a later load of a monthly file changed."""
    return RL.reload_changes(all_loads(spark, tables_dir))


def delay_factor_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the variation in departure delay each factor explains."""
    return R.delay_factor_strength(fact(spark, tables_dir))


def evening_delay_inheritance(spark: SparkSession, tables_dir: str, min_days: int = 10) -> DataFrame:
    """How much of the evening's delay each Brazilian airport inherits from
    its morning."""
    return R.evening_delay_inheritance(wide(spark, tables_dir), min_days)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per airport and carrier, and those that delays broke."""
    return R.missed_connections(fact(spark, tables_dir))


def turnaround_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before each departure its carrier's latest aircraft landed
    there, and how late that one was."""
    return G.turnaround_times(fact(spark, tables_dir))


def aircraft_on_ground(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most aircraft that stood at an airport at once, per day."""
    return G.aircraft_on_ground(fact(spark, tables_dir))


def disruption_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of late and cancelled departures that follow each other closely."""
    return G.disruption_episodes(fact(spark, tables_dir))


def delay_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays by carrier, origin and month, with all subtotals."""
    return R.delay_subtotals(wide(spark, tables_dir))


def carrier_network_size(spark: SparkSession, tables_dir: str, days: int = 28, summaries_dir: str | None = None) -> DataFrame:
    """How many distinct routes each carrier flew in the ``days`` days up to
    each date, answered from stored daily summaries.

    Pass ``summaries_dir`` to choose where they are stored; other spans can be
    asked of them later with ``reports.network_size``, without the flights. By
    default that is a new folder below the session's shared one."""
    summaries = R.daily_route_summaries(fact(spark, tables_dir))
    if not summaries_dir and not has_shared_dir(spark):
        return R.network_size(materialize(summaries), days)
    path = summaries_dir or new_work_dir(spark, "route-summaries")
    refresh_table(summaries, path)
    return R.network_size(spark.read.parquet(path), days)
