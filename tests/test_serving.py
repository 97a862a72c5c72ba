"""Charts and the trade gate over a small made-up lake."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.plans import pipelines as P
from stratum.plans import serving as SV
from tests.quote_records import record


@pytest.fixture()
def lake(spark, scratch):
    rows = [
        ("ABEV3", "1d", dt.date(2024, 12, 30), 9), ("ABEV3", "1d", dt.date(2025, 1, 2), 10), ("ABEV3", "1d", dt.date(2025, 1, 3), 11),
        ("ABEV3", "1m", dt.date(2025, 1, 1), 11), ("PETR4", "1d", dt.date(2025, 1, 2), 30),
    ]
    price = [F.col("p").cast("decimal(18,2)").alias(c) for c in ("open", "high", "low", "close")]
    candles = spark.createDataFrame(rows, "ticker string, timeframe string, time date, p int").select(
        "ticker", "timeframe", "time", F.lit("010").alias("tipo_mercado"), *price, F.col("p").cast("decimal(38,2)").alias("volume_total"),
        F.current_timestamp().alias("_ingested_at"), F.lit("r").alias("_dag_run_id"),
    )
    P.write_candles(candles, P.quote_layer_paths(scratch)["gold"])
    return scratch


def test_chart_reads_one_ticker_of_the_stored_candles(spark, lake):
    assert [(r.ticker, r.time.day, r.close) for r in SV.candle_chart(spark, lake).collect()] == [("ABEV3", 30, 9.0), ("ABEV3", 2, 10.0), ("ABEV3", 3, 11.0)]
    assert [r.time.day for r in SV.candle_chart(spark, lake, "ABEV3", year=2025, limit=1).collect()] == [2]
    assert [r.time.day for r in SV.candle_chart(spark, lake, "ABEV3", before=dt.date(2025, 1, 3), limit=1).collect()] == [2]
    assert SV.candle_chart(spark, lake, "NONE3").collect() == []
    plan = SV.candle_chart(spark, lake, "PETR4")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ticker" in plan
    with pytest.raises(ValueError):
        SV.candle_chart(spark, lake, "PETR4", year=2025, before=dt.date(2025, 1, 3))


def test_gate_judges_the_newest_snapshot_of_every_year(spark, scratch):
    bad, good = record(low=3000), record()
    rows = [(2023, "a", bad), (2023, "b", good), (2023, "b", good), (2025, "a", bad), (2025, "a", record(ticker="ODD3F", market="020", open=0, high=0, low=0, close=0)), (None, "a", bad)]
    lines = spark.createDataFrame(rows, "year int, _ingested_date string, content string").select(
        "content", F.current_timestamp().alias("_ingested_at"), F.lit("f").alias("_source_file"), F.lit("r").alias("_dag_run_id"), "year", "_ingested_date"
    )
    lines.write.partitionBy("year", "_ingested_date").parquet(P.quote_layer_paths(scratch)["bronze"])
    assert [(r.year, r.trades, r.bad_range, r.unpriced_odd_lot, r.passed) for r in SV.bronze_gate(spark, scratch).collect()] == [
        (2023, 2, 0, 0, True), (2025, 2, 1, 1, False)
    ]
    assert [r.year for r in SV.bronze_gate(spark, scratch, 2025, 2025).collect()] == [2025]
    with pytest.raises(ValueError, match="2022, 2024"):
        SV.bronze_gate(spark, scratch, 2022, 2025)
    with pytest.raises(ValueError):
        SV.bronze_gate(spark, scratch, 2025, 2023)
