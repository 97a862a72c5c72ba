"""Profiling, audit and catalog jobs over the flight layers and metadata.

Reads ``flight_records`` and the registries for profiles; ``column_docs``,
``table_tags``, ``lineage_events`` and ``run_events`` for catalog reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import graph as G
from stratum.operators import metadata as MD
from stratum.operators import quality as QA
from stratum.operators.flights import METRIC_COLUMNS, TIME_COLUMNS
from stratum.plans import flights as FP
from stratum.session import materialize
from stratum.sources.tables import (
    AIRPORT_REGISTRY,
    COLUMN_DOCS,
    FLIGHT_CODES,
    FLIGHT_RECORDS,
    FOREIGN_CARRIERS,
    LINEAGE_EVENTS,
    NATIONAL_CARRIERS,
    QUOTE_LINES,
    RUN_EVENTS,
    TABLE_TAGS,
    read_table,
)


def sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How absent and fractional times are written in bronze flights."""
    return QA.sentinel_profile(read_table(spark, tables_dir, FLIGHT_RECORDS))


CAST_COVERAGE_COLUMNS = [*TIME_COLUMNS, *[f"{t}_data" for t in TIME_COLUMNS], *METRIC_COLUMNS, "codigo_justificativa"]


def cast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL count of each typed or derived silver flight column."""
    return QA.non_null_counts(FP.silver_mirror(spark, tables_dir), CAST_COVERAGE_COLUMNS)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and target row counts of the silver flight and carrier tables."""
    bronze = read_table(spark, tables_dir, FLIGHT_RECORDS)
    nat = read_table(spark, tables_dir, NATIONAL_CARRIERS)
    fgn = read_table(spark, tables_dir, FOREIGN_CARRIERS)

    def n(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    silver_rows = n(FP.silver_mirror(spark, tables_dir))
    carrier_rows = n(FP.carriers(spark, tables_dir))
    one = spark.range(1)
    vra = one.select(
        F.lit("silver.vra").alias("destino"),
        n(bronze).alias("fonte_1"),
        F.lit(None).cast("bigint").alias("fonte_2"),
        n(bronze).alias("soma"),
        silver_rows.alias("linhas_destino"),
    )
    emp = one.select(
        F.lit("silver.empresas").alias("destino"),
        n(nat).alias("fonte_1"),
        n(fgn).alias("fonte_2"),
        (n(nat) + n(fgn)).alias("soma"),
        carrier_rows.alias("linhas_destino"),
    )
    return vra.unionByName(emp).withColumn("diferenca", F.col("linhas_destino") - F.col("soma"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, present and absent values of each bronze flight column."""
    return QA.null_profile(read_table(spark, tables_dir, FLIGHT_RECORDS))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the delay metrics."""
    return QA.numeric_summary(FP.wide(spark, tables_dir), METRIC_COLUMNS)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze flight rows that repeat an earlier row in full."""
    return QA.duplicate_count(read_table(spark, tables_dir, FLIGHT_RECORDS))


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze flight rows and latest load time per source file."""
    return QA.rows_per_file(read_table(spark, tables_dir, FLIGHT_RECORDS))


def key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows with a usable code in each registry."""
    return QA.key_coverage([(t, read_table(spark, tables_dir, t)) for t in (AIRPORT_REGISTRY, NATIONAL_CARRIERS, FOREIGN_CARRIERS)])


COUNTED_TABLES = [
    QUOTE_LINES,
    FLIGHT_RECORDS,
    AIRPORT_REGISTRY,
    NATIONAL_CARRIERS,
    FOREIGN_CARRIERS,
    FLIGHT_CODES,
    RUN_EVENTS,
    COLUMN_DOCS,
    TABLE_TAGS,
    LINEAGE_EVENTS,
]


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per input table."""
    return QA.labelled_counts([(t, read_table(spark, tables_dir, t)) for t in COUNTED_TABLES])


def fill_missing_codes(spark: SparkSession, tables_dir: str, sentinel: str = "-1") -> DataFrame:
    """Bronze flights lacking an authorisation code, with the sentinel filled."""
    return QA.fill_missing(read_table(spark, tables_dir, FLIGHT_RECORDS), "codigo_di", sentinel)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """The first rows of the bronze flight table, ordered or not."""
    return QA.preview(read_table(spark, tables_dir, FLIGHT_RECORDS), n, order)


DEFAULT_LOOKUP_CODES = ("SBGR", "SBSP", "SBBR", "SBGL", "SBKP", "SBCF")


def registry_lookup(spark: SparkSession, tables_dir: str, codes: Sequence[str] = DEFAULT_LOOKUP_CODES) -> DataFrame:
    """Airport registry rows for a list of codes, exact match, repeats kept."""
    return read_table(spark, tables_dir, AIRPORT_REGISTRY).filter(F.col("icao").isin(*codes))


def documentation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver and gold table: columns lacking a comment."""
    return MD.documentation_coverage(read_table(spark, tables_dir, COLUMN_DOCS))


def tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of the gold tables."""
    return MD.tag_report(read_table(spark, tables_dir, TABLE_TAGS))


def lineage_edges(
    spark: SparkSession, tables_dir: str, prefix: str = "aerolake.", as_of: dt.date = dt.date(2025, 12, 31), days: int = 7
) -> DataFrame:
    """Recent distinct source -> target edges under a catalog prefix."""
    return MD.lineage_edges(read_table(spark, tables_dir, LINEAGE_EVENTS), prefix, as_of, days)


def lineage_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table's full upstream lineage with the fewest hops."""
    closure = G.ancestors(MD.all_edges(read_table(spark, tables_dir, LINEAGE_EVENTS)))
    return closure.select("destino", "origem", F.col("saltos").cast("int"))


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expectation pass and fail counts of the latest contract run."""
    return MD.expectation_report(read_table(spark, tables_dir, RUN_EVENTS))


def route_reachability(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Airports reachable from a start airport over flown routes, fewest legs.
    Without a start, the origin with the most completed flights is used."""
    flown = FP.fact(spark, tables_dir).filter(
        (F.col("voo_realizado") == F.lit(True)) & F.col("icao_origem").isNotNull() & F.col("icao_destino").isNotNull()
    )
    # Flights per route, computed once: the edges, and the start's weight.
    routes = materialize(
        flown.groupBy(F.col("icao_origem").alias("origem"), F.col("icao_destino").alias("destino")).agg(F.count(F.lit(1)).alias("voos"))
    )
    if start is None:
        row = routes.groupBy("origem").agg(F.sum("voos").alias("voos")).orderBy(F.col("voos").desc(), "origem").first()
        if row is None:
            return spark.createDataFrame([], "icao string, pernas int")
        start = row["origem"]
    reach = G.shortest_hops_from(routes.select("origem", "destino"), start)
    return reach.select(F.col("node").alias("icao"), F.col("hops").cast("int").alias("pernas"))
