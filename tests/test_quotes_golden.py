"""Golden cases for quote parsing, gates, deduplication, candles and reads.

Every record, ticker and price below is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.operators import candles as C
from stratum.operators import quotes as QU
from stratum.operators.dedupe import newest_snapshot
from stratum.plans import quotes as QP
from tests.quote_records import record

BRONZE = "content string, _ingested_at timestamp, _source_file string, _dag_run_id string, year int, _ingested_date string"


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_record_layout_is_245_characters():
    assert len(record()) == 245


def test_latest_row_wins_with_exact_decimals(spark):
    def rec(close, volume):
        return record(open=1234, high=5678, low=1000, close=close, volume=volume)

    rows = [
        (rec(9999, 123456), dt.datetime(2024, 1, 2), "COTAHIST_Z_OLD.TXT", "r1", 2024, "s"),
        (rec(1234, 123456), dt.datetime(2024, 1, 3), "COTAHIST_A.TXT", "r2", 2024, "s"),
        (rec(5678, 123456), dt.datetime(2024, 1, 3), "COTAHIST_Z.TXT", "r2", 2024, "s"),
    ]
    silver = QU.silver_quotes(QU.trade_records(bronze(spark, rows)), F.lit("run"), F.lit(dt.datetime(2024, 1, 4)), F.lit("b"))
    out = silver.collect()
    assert len(out) == 1
    r = out[0]
    assert r["preco_fechamento"] == Decimal("56.78")
    assert r["volume_total"] == Decimal("1234.56")
    assert r["entity_id"] == "TEST3|2024-01-02|010"
    assert r["_raw_source_file"] == "COTAHIST_Z.TXT"
    assert dict(silver.dtypes)["preco_abertura"] == "decimal(18,2)"


def test_unreadable_record_fails_only_its_year(spark):
    rows = [
        (record(volume=1), dt.datetime(2024, 1, 3), "f", "r", 2024, "s"),
        (record(date="00000000", ticker="", volume=1), dt.datetime(2024, 1, 3), "f", "r", 2024, "s"),
        (record(date="20250102", volume=1), dt.datetime(2025, 1, 3), "g", "r", 2025, "s"),
    ]
    silver = QU.silver_quotes(QU.trade_records(bronze(spark, rows)), F.lit("run"), F.lit(dt.datetime(2025, 1, 4)), F.lit("b"))
    assert [r["year"] for r in silver.collect()] == [2025]


def test_newest_snapshot_per_year(spark):
    rows = [
        ("a", dt.datetime(2024, 1, 1), "f", "r", 2024, "2024-01-01_00-00-00"),
        ("b", dt.datetime(2024, 1, 2), "f", "r", 2024, "2024-01-02_00-00-00"),
        ("c", dt.datetime(2024, 1, 1), "d", "r", None, "2024-01-01_00-00-00"),
        ("d", dt.datetime(2024, 1, 3), "d", "r", None, "2024-01-03_00-00-00"),
    ]
    kept = sorted(r["content"] for r in newest_snapshot(bronze(spark, rows)).collect())
    assert kept == ["b", "d"]


def test_bronze_gate_cases(spark):
    years = spark.createDataFrame([(2024,), (2023,)], "year int")
    good = [record(), record(market="020", open=0, high=0, low=0, close=0), "99" + " " * 243]
    bad = [
        record(date="00000000", ticker=""),
        record(open=0, high=0, low=0, close=0),
        record(open=1000, high=1000, low=2000, close=1500),
    ]
    rows = [(c, dt.datetime(2024, 1, 3), "f", "r", 2024, "s") for c in bad]
    rows += [(c, dt.datetime(2023, 1, 3), "f", "r", 2023, "s") for c in good]
    out = {r["year"]: r for r in QU.bronze_gate_counts(QU.trade_records(bronze(spark, rows)), years).collect()}
    assert out[2023]["passed"] and out[2023]["unpriced_odd_lot"] == 1 and out[2023]["trades"] == 2
    assert (out[2024]["bad_key"], out[2024]["bad_price"], out[2024]["bad_range"]) == (1, 1, 1)
    assert not out[2024]["passed"]
    trailer_only = bronze(spark, [("99" + " " * 243, dt.datetime(2024, 1, 3), "f", "r", 2024, "s")])
    empty = QU.bronze_gate_counts(QU.trade_records(trailer_only), years.filter("year = 2024")).first()
    assert empty["trades"] == 0 and not empty["passed"]


def _silver(spark, rows):
    schema = "ticker string, data_pregao date, tipo_mercado string, preco_abertura decimal(18,2), preco_maximo decimal(18,2), preco_minimo decimal(18,2), preco_fechamento decimal(18,2), volume_total decimal(18,2), _ingested_at timestamp"
    d = Decimal
    return spark.createDataFrame(
        [(t, dt.date.fromisoformat(day), m, d(o), d(h), d(lo), d(c), d(v), dt.datetime(2024, 3, 1)) for t, day, m, o, h, lo, c, v in rows],
        schema,
    )


CANDLE_ROWS = [
    ("VALE3", "2024-01-02", "010", 10, 12, 9, 11, 100),
    ("VALE3", "2024-01-31", "010", 20, 25, 18, 22, 200),
    ("VALE3", "2024-02-05", "010", 30, 35, 28, 33, 300),
    ("VALE5", "2024-01-02", "010", 10, 12, 9, 11, 100),
    ("PETR4", "2024-01-02", "010", 10, 12, 9, 11, 100),
    ("VALE3", "2024-01-03", "020", 10, 12, 9, 11, 100),
    ("VALE3", "2024-01-04", "010", 10, 8, 9, 11, 100),
]


def test_daily_and_monthly_candles(spark):
    candles = QP.candles_from_silver(_silver(spark, CANDLE_ROWS), ["VALE"])
    vale3 = candles.filter("ticker = 'VALE3'")
    daily = sorted(r["time"].isoformat() for r in vale3.filter("timeframe = '1d'").collect())
    assert daily == ["2024-01-02", "2024-01-31", "2024-02-05"]
    monthly = {r["time"].isoformat(): r for r in vale3.filter("timeframe = '1m'").collect()}
    jan = monthly["2024-01-01"]
    assert (jan["open"], jan["high"], jan["low"], jan["close"], jan["volume_total"]) == (10, 25, 9, 22, 300)
    feb = monthly["2024-02-01"]
    assert (feb["open"], feb["high"], feb["low"], feb["close"], feb["volume_total"]) == (30, 35, 28, 33, 300)
    assert {r["ticker"] for r in candles.collect()} == {"VALE3", "VALE5"}
    assert dict(candles.dtypes)["volume_total"] == "decimal(38,2)"


def test_unknown_prefix_and_blank_prefix_are_errors(spark):
    with pytest.raises(ValueError):
        QP.candles_from_silver(_silver(spark, CANDLE_ROWS), ["UNKNOWN"])
    with pytest.raises(ValueError):
        C.normalize_prefixes(["VALE", " "])
    assert C.normalize_prefixes(" VALE , ,PETR,VALE") == ["VALE", "PETR"]


def _served(spark):
    schema = "ticker string, time date, timeframe string, tipo_mercado string, open decimal(18,2), high decimal(18,2), low decimal(18,2), close decimal(18,2), volume_total decimal(38,2)"
    d = Decimal
    rows = [
        ("VALE3", dt.date(2024, 12, 31), "1d", "010", d("10.00"), d("12.00"), d("9.00"), d("11.00"), d("100")),
        ("VALE3", dt.date(2025, 1, 2), "1d", "010", d("10.25"), d("12.50"), d("9.75"), d("11.25"), d("200")),
        ("VALE3", dt.date(2025, 1, 3), "1d", "010", d("11.25"), d("13.50"), d("10.75"), d("12.25"), d("300")),
        ("VALE3", dt.date(2025, 1, 1), "1m", "010", d("10.25"), d("13.50"), d("9.75"), d("12.25"), d("500")),
    ]
    return spark.createDataFrame(rows, schema)


def test_candle_reads(spark):
    c = _served(spark)
    year = [r["time"].isoformat() for r in C.candle_range(c, "VALE3", "1d", year=2025).collect()]
    assert year == ["2025-01-02", "2025-01-03"]
    before = [r["time"].isoformat() for r in C.candles_before(c, "VALE3", dt.date(2025, 1, 4), "1d", limit=2).collect()]
    assert before == ["2025-01-02", "2025-01-03"]
    monthly = C.candle_range(c, "VALE3", "1M").collect()
    assert [r["time"].isoformat() for r in monthly] == ["2025-01-01"] and isinstance(monthly[0]["open"], float)
    assert C.candle_range(c, "PETR4", "1d").count() == 0
    assert C.candle_range(c, "VALE3", "5min").count() == 0
    for bad in (
        lambda: C.candle_range(c, "VALE3", "1h"),
        lambda: C.candle_range(c, "../etc", "1d"),
        lambda: C.candle_range(c, "VALE3", "1d", start=dt.date(2025, 2, 1), end=dt.date(2025, 1, 1)),
        lambda: C.candles_before(c, "VALE3", dt.date(2025, 1, 4), year=2025),
        lambda: C.candle_range(c, "VALE3", "1d", limit=0),
    ):
        with pytest.raises(ValueError):
            bad()


def test_raw_gate_violations_in_order(spark):
    cases = {
        "ok": ["00" + " " * 243 + "\r", record(), "99" + " " * 243],
        "blank": [record(), ""],
        "width": ["01"],
        "type": ["XX" + " " * 243],
        "bytes": ["ÿÿ" + " " * 243],
    }
    rows = []
    for name, lines in cases.items():
        for i, content in enumerate(lines, start=1):
            rows.append((content, dt.datetime(2024, 1, 3), f"{name}.TXT", "r", 2024, "s", i))
    lines = spark.createDataFrame(rows, BRONZE + ", line_no bigint")
    got = {r["source_file"]: (r["line_no"], r["violation"]) for r in QP.raw_gate(lines, spark, (2024, 2025)).collect()}
    assert got["blank.TXT"] == (2, "blank")
    assert got["width.TXT"] == (1, "bad_width")
    assert got["type.TXT"] == (1, "bad_type")
    # Two 2-byte characters make the line 247 bytes: width is tested first.
    assert got["bytes.TXT"] == (1, "bad_width")
    assert "ok.TXT" not in got
    assert got[None] == (None, "missing_input")


def test_batch_merge_newer_wins_and_counts_rows_before_old_start(spark):
    c = _served(spark).filter("timeframe = '1d'")
    old = c.filter("time >= '2025-01-01'")
    new = c.filter("time <= '2025-01-02'").withColumn("close", F.col("close") + F.lit(Decimal("0.01")))
    out = C.merge_candle_batches(old, new).collect()
    assert [r["time"].isoformat() for r in out] == ["2024-12-31", "2025-01-02", "2025-01-03"]
    assert [r["from_new"] for r in out] == [True, True, False]
    assert out[1]["close"] == Decimal("11.26")
    assert {r["added_before_start"] for r in out} == {1}
