"""Reports that users read as they are, on a few made-up rows with a missing
value and a tie each, against results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.operators import candles as C
from stratum.operators import modeling as M
from stratum.operators import reports as R
from stratum.operators.flights import BRONZE_COLUMNS
from stratum.operators.quotes import Q
from stratum.plans import flights as FP
from stratum.plans import ingest as I

BRONZE = ", ".join(f"{c} {'timestamp' if c == '_ingerido_em' else 'string'}" for c in BRONZE_COLUMNS)
JAN, FEB = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def _bag(df):
    return sorted(_tuples(df), key=str)


@pytest.fixture(scope="module")
def wide(spark):
    def flight(carrier, origin, month, hour, weekday, left, arrived, status="REALIZADO"):
        saved = None if left is None or arrived is None else left - arrived
        return (carrier, origin, f"name {origin}", month, hour, weekday, left, arrived, saved, None if left is None else left <= 15, status, None if status is None else status == "CANCELADO", f"{origin} - X")

    rows = [
        flight("A", "P", JAN, 8, "segunda", 10, 0), flight("A", "P", JAN, 8, "segunda", 16, 16), flight("A", "P", JAN, 8, "domingo", None, None, "CANCELADO"),
        flight("B", "P", FEB, 23, "domingo", 15, 14), flight("B", "Q", FEB, 0, "sabado", 40, 20), flight(None, "Q", FEB, 0, "sabado", -3, -9),
        flight("B", None, None, None, None, 90, 74, None), flight("B", "Q", None, None, None, None, 5, None),
    ]
    return spark.createDataFrame(
        rows, "nome_companhia string, icao_origem string, nome_aeroporto_origem string, mes_referencia timestamp, hora_partida_prevista int, dia_semana string, "
        "atraso_partida_min int, atraso_chegada_min int, minutos_recuperados int, partida_pontual boolean, situacao_voo string, voo_cancelado boolean, rota_icao string",
    )


def test_delay_by_hour_and_weekday(wide):
    assert _tuples(R.delay_by_hour(wide)) == [(0, 2, 18.5, 50.0), (8, 3, 13.0, 50.0), (23, 1, 15.0, 0.0)]
    assert _tuples(R.delay_by_weekday(wide)) == [("domingo", 1, 2, 15.0, 0.0), ("segunda", 2, 2, 13.0, 50.0), ("sabado", 7, 2, 18.5, 50.0)]


def test_monthly_reports(wide):
    assert _bag(R.monthly_punctuality_by_carrier(wide)) == sorted([("A", JAN, 3, 33.33, 50.0), ("B", FEB, 2, 0.0, 50.0), (None, FEB, 1, 0.0, 100.0)], key=str)
    assert _bag(R.airport_traffic_by_month(wide)) == sorted(
        [("P", JAN, "name P", 3, 1, 50.0), ("P", FEB, "name P", 1, 0, 0.0), ("Q", FEB, "name Q", 2, 0, 50.0)], key=str
    )


def test_recovery_outcomes_and_unmeasured_flights(wide):
    # Recovered minutes: 10, 1, 20, 6 and 16; arrivals 0, 14, 20, -9 and 74.
    assert _tuples(R.recovery_outcomes(wide)) == [(5, 2, 3, 2)]
    assert _bag(R.unmeasured_by_status(wide)) == sorted([("REALIZADO", 5, 0), ("CANCELADO", 1, 1), (None, 2, 1)], key=str)


def test_carrier_route_share(wide):
    got = {r[:2]: r[2:] for r in _tuples(R.carrier_route_share(wide))}
    assert got == {("P - X", "A"): (3, 4, 75.0), ("P - X", "B"): (1, 4, 25.0), ("Q - X", "B"): (2, 3, 66.67), ("Q - X", None): (1, 3, 33.33), ("None - X", "B"): (1, 1, 100.0)}


def test_dedupe_effect_names_the_file_that_loses_rows(spark, tmp_path):
    def row(number, file, day, reason="N/A"):
        return ("TAM", number, "0", "N", "SBGR", "SBSP", "2025-01-01 08:00:00", "null", "null", None, "REALIZADO", reason, file, dt.datetime(2025, 2, day))

    rows = [row("1", "a", 1), row("1", "a", 1, "X"), row("1", "b", 2), row("2", "b", 2), row("3", "c", 3), row("3", "b", 2)]
    spark.createDataFrame(rows, BRONZE).write.parquet(str(tmp_path / "flight_records.parquet"))
    assert _bag(FP.flight_dedupe_effect(spark, str(tmp_path))) == [("a", 2, 1, 1), ("b", 3, 2, 1), ("c", 1, 0, 1)]
    assert M.dedupe_flights(FP.silver_mirror(spark, str(tmp_path))).count() == 3


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text('code,n,share,day\n"x, y",1,0.5,2025-01-02\n,2,3,\n')
    df = I.scan_csv_inferred(spark, str(tmp_path), "inferred_rows")
    assert dict(df.dtypes) == {"code": "string", "n": "int", "share": "double", "day": "date"}
    assert _tuples(spark.sql("select * from inferred_rows order by n")) == [("x, y", 1, 0.5, dt.date(2025, 1, 2)), (None, 2, 3.0, None)]


def _quotes(spark):
    def quote(ticker, day, opened, high, low, close, volume=1, market="010"):
        return (ticker, day and dt.date(2025, *day), market, *[Decimal(x) for x in (opened, high, low, close, volume)])

    rows = [
        quote("UP3 ", (1, 2), 10, 12, 9, 10, 5), quote("UP3", (1, 31), 10, 20, 10, 15, 5), quote("UP3", (2, 3), 15, 15, 10, 12, 7),
        quote("DN4", (1, 2), 10, 10, 8, 8, 10), quote("DN4", (2, 3), 8, 9, 8, 9, 7), quote("DN4", (2, 4), 9, 9, 9, 9, 1),
        quote("LOW1", (1, 2), 10, 12, 11, 12), quote("HI1", (1, 2), 10, 11, 9, 12), quote("ZERO1", (1, 2), 0, 1, 0, 1),
        quote("ODD3F", (1, 2), 1, 1, 1, 1, market="020"), quote("  ", (1, 2), 1, 1, 1, 1), quote(None, (1, 2), 1, 1, 1, 1), quote("DAY1", None, 1, 1, 1, 1),
    ]
    names = f"{Q.ticker} string, {Q.date} date, {Q.market} string, " + ", ".join(f"{c} decimal(18,2)" for c in (Q.open, Q.high, Q.low, Q.close, Q.volume))
    return spark.createDataFrame(rows, names)


def test_tickers_that_yield_candles_and_their_search(spark):
    quotes = _quotes(spark)
    assert _tuples(C.valid_tickers(quotes)) == [("DN4",), ("UP3",)]
    stored = spark.createDataFrame([("VALE3",), ("VALE3",), ("PETR4",), ("va le",), (None,), ("ALE1",)], "ticker string")
    assert _tuples(C.search_tickers(stored, " ale")) == [("ALE1",), ("VALE3",)]
    assert _tuples(C.search_tickers(stored, None)) == [("ALE1",), ("PETR4",), ("VALE3",)]
    # Search text is plain text, not a pattern.
    assert _tuples(C.search_tickers(stored, "A.E")) == []


def test_candle_reports(spark):
    daily = C.daily_candles(C.valid_quotes(_quotes(spark)), F.lit("run"), F.current_timestamp())
    directions = C.candle_direction(daily)
    jan2, jan31, feb3, feb4 = (dt.date(2025, *d) for d in ((1, 2), (1, 31), (2, 3), (2, 4)))
    # A close equal to the open is up.
    assert {(r.ticker, r.time): r.direction for r in directions.collect()} == {
        ("UP3", jan2): "up", ("UP3", jan31): "up", ("UP3", feb3): "down", ("DN4", jan2): "down", ("DN4", feb3): "up", ("DN4", feb4): "up"
    }
    assert _tuples(C.market_breadth(directions)) == [(jan2, 1, 1, 2), (jan31, 1, 0, 1), (feb3, 1, 1, 2), (feb4, 1, 0, 1)]
    monthly = C.monthly_candles(daily)
    returns = {(r.ticker, r.time.month): (r.prev_close and int(r.prev_close), r.return_pct) for r in C.monthly_returns(monthly).collect()}
    assert returns == {("UP3", 1): (None, None), ("UP3", 2): (15, -20.0), ("DN4", 1): (None, None), ("DN4", 2): (8, 12.5)}
    # January ties at a volume of 10.
    assert {(r.time.month, r.ticker) for r in C.top_volume_per_month(monthly, 1).collect()} == {(1, "DN4"), (2, "DN4")}
    assert {r[0]: r[3:] for r in _tuples(C.trading_gaps(daily))} == {"UP3": (3, 3, 0), "DN4": (3, 4, 1)}
