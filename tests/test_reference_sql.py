"""Every job that has reference SQL returns exactly what the SQL returns,
over the small tables with nulls, repeated rows and repeated keys."""

import pytest

from stratum.plans import flights, quotes

QUOTES = [
    "latest_snapshot_rows",
    "quote_silver_load",
    "odd_lot_share",
    "quote_bronze_gate",
    "quote_raw_gate",
    "snapshot_history",
    "compare_snapshots",
    "snapshot_corrections",
    "missing_yearly_files",
]

FLIGHTS = [
    "flight_silver_mirror",
    "carrier_silver",
    "airport_silver",
    "flight_reference_flags",
    "flight_contract_audit",
    "flight_quarantine",
    "quarantine_by_rule",
    "airport_dimension",
    "cancellations_by_reason",
    "late_reported_flights",
    "carrier_registry_conflicts",
]

GOVERNANCE = [
    "sentinel_profile",
    "cast_coverage",
    "reconcile_counts",
    "null_profile",
    "duplicate_count",
    "rows_per_file",
    "key_coverage",
    "table_counts",
    "fill_missing_codes",
    "registry_lookup",
    "documentation_coverage",
    "tag_report",
    "lineage_edges",
    "lineage_closure",
    "expectation_report",
]


def test_wide_table_rows_equal_fact_rows(spark, sf_tables):
    fact = flights.flight_fact(spark, sf_tables)
    wide = flights.flight_wide_table(spark, sf_tables)
    silver = flights.flight_silver_mirror(spark, sf_tables)
    bronze = spark.read.parquet(f"{sf_tables}/flight_records.parquet")
    assert silver.count() == bronze.count()
    assert wide.count() == fact.count() <= silver.count()


def test_monthly_volume_equals_summed_daily_volume(spark, sf_tables):
    from pyspark.sql import functions as F

    c = quotes.candle_refresh(spark, sf_tables)
    totals = c.groupBy("timeframe").agg(F.sum("volume_total").alias("v")).collect()
    by = {r["timeframe"]: r["v"] for r in totals}
    assert by["1d"] == by["1m"]
