"""Reports over a few made-up flights, against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions.time import parse_wall_clock, whole_minutes
from stratum.operators import reports as R

COLUMNS = (
    "nome_companhia string, nome_aeroporto_origem string, municipio_origem string, uf_origem string, pais_origem string, rota_municipios string, "
    "rota_icao string, escopo_voo string, atraso_partida_min int, atraso_chegada_min int, minutos_recuperados int, partida_pontual boolean, voo_cancelado boolean"
)


@pytest.fixture(scope="module")
def wide(spark):
    def flight(carrier, airport, scope, left, arrived, country="Brasil"):
        saved = None if arrived is None else left - arrived
        on_time = None if left is None else left <= 15
        return (carrier, airport, "C", "U", country, f"{airport}-X", f"{airport}X", scope, left, arrived, saved, on_time, left is None)

    home, away = "Domestico", "Internacional"
    return spark.createDataFrame(
        [
            flight("A", "P", home, 10, 5), flight("A", "P", home, 21, 20), flight("A", "P", away, 60, 30), flight("A", "P", away, 61, 61),
            flight("B", "Q", home, 20, 22), flight("B", "Q", home, 0, 0), flight("B", "Q", away, None, None), flight("B", "Q", away, 5, None),
            flight(None, None, home, 30, 10), flight(None, None, home, 40, 20), flight("B", "R", home, 99, 99), flight("A", "Z", away, 99, 0, "Exterior"),
        ],
        COLUMNS,
    )


def _rows(df, *names):
    return [tuple(r[n] for n in names) for r in df.collect()]


def test_delay_by_airport(wide):
    got = _rows(R.delay_by_airport(wide, min_n=2), "nome_aeroporto_origem", "voos", "atraso_medio_min", "pct_atrasados")
    assert got == [(None, 2, 35.0, 100.0), ("P", 4, 38.0, 75.0), ("Q", 4, 8.33, 33.33)]


def test_delay_by_route(wide):
    got = _rows(R.delay_by_route(wide, min_n=2, k=2), "rota_icao", "voos", "atraso_medio_min")
    assert got == [("NoneX", 2, 35.0), ("PX", 2, 15.5)]


def test_scope_gap_by_airport(wide):
    got = _rows(R.scope_gap_by_airport(wide, min_n=2), "nome_aeroporto_origem", "atraso_domestico", "atraso_internacional", "diferenca_min")
    assert got == [("P", 15.5, 60.5, 45.0), ("Q", 10.0, 5.0, -5.0)]


def test_recovery(wide):
    got = _rows(R.recovery_by_carrier(wide, min_n=2), "nome_companhia", "voos", "recuperados_medio_min")
    assert got == [("A", 5, 27.0), (None, 2, 20.0), ("B", 3, -0.67)]
    got = _rows(R.recovery_by_route(wide, min_n=1, k=2), "rota_icao", "recuperados_medio_min")
    assert got == [("QX", -1.0), ("RX", 0.0)]


def test_far_dates_and_trailing_newlines_are_no_times(spark):
    row = spark.createDataFrame([("9999-12-31 00:00:00", "0001-01-01 00:00:00", "2025-01-01 10:00:00\n")], "a string, b string, c string").select(
        whole_minutes(parse_wall_clock("b"), parse_wall_clock("a")).alias("far"), parse_wall_clock("c").alias("cut"), parse_wall_clock(F.lit("2025-01-01 10:00:00")).alias("good")
    ).first()
    assert (row.far, row.cut, row.good) == (None, None, dt.datetime(2025, 1, 1, 10))
