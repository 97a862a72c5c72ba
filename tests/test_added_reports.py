"""Reports on small made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.operators import candles as C
from stratum.operators import reports as R

DAY = dt.date(2024, 1, 1)


def _daily(spark, closes, volumes=None):
    rows = [
        (ticker, DAY + dt.timedelta(i), Decimal(close), Decimal(volumes[i] if volumes else 1))
        for ticker, series in closes.items() for i, close in enumerate(series)
    ]
    return spark.createDataFrame(rows, "ticker string, time date, close decimal(18,2), volume_total decimal(38,2)")


def test_volume_spikes_compare_with_the_candles_before(spark):
    daily = _daily(spark, {"A": [1] * 6}, [10, 10, 50, 151, 0, 1000])
    got = {r["time"].day: (r["baseline_volume"], r["ratio"]) for r in C.volume_spikes(daily, window=2, multiple=5).collect()}
    # Day 3 is exactly five times its baseline, day 4 is 151 against 30.
    assert got == {4: (30.0, pytest.approx(151 / 30)), 6: (75.5, pytest.approx(1000 / 75.5))}


def test_risk_profile(spark):
    rows = {r["ticker"]: r for r in C.risk_profile(_daily(spark, {"A": [100, 110, 99], "B": [100, 130, 117], "C": [5]})).collect()}
    # Returns: A +10 %, -10 %; B +30 %, -10 %; market +20 %, -10 %.
    assert rows["A"]["beta"] == pytest.approx(2 / 3) and rows["B"]["beta"] == pytest.approx(4 / 3)
    assert rows["A"]["volatility"] == pytest.approx(0.02**0.5) and rows["A"]["max_drawdown"] == pytest.approx(0.1)
    assert (rows["C"]["candles"], rows["C"]["volatility"], rows["C"]["beta"], rows["C"]["max_drawdown"]) == (1, None, None, 0.0)


def test_factor_strength(spark):
    rows = [(0, 8, "N", "seg", None, "TAM"), (10, 8, "N", "seg", "X", "TAM"), (20, 9, "N", "ter", None, "GLO"), (30, 9, "N", "ter", "X", "GLO")]
    fact = spark.createDataFrame(rows, "atraso_partida_min int, " + ", ".join(f"{c} string" for c in R.DELAY_FACTORS))
    got = {r["fator"]: r for r in R.delay_factor_strength(fact).collect()}
    # Total 500; the hour's means 5 and 25 lie 10 from 15, so it explains 400.
    assert got["hora_partida_prevista"]["pct_explicado"] == pytest.approx(80) and got["icao_origem"]["pct_explicado"] == pytest.approx(20)
    assert got["hora_partida_prevista"]["pct_ajustado"] == pytest.approx(70) and got["codigo_tipo_linha"]["grupos"] == 1
    moved = {r["fator"]: r["pct_explicado"] for r in R.delay_factor_strength(fact.withColumn("atraso_partida_min", F.col("atraso_partida_min") + 7)).collect()}
    assert moved["icao_origem"] == pytest.approx(20)


def test_evening_inherits_half_the_morning(spark):
    rows = [("SBGR", "Brasil", dt.datetime(2024, 1, day, hour), hour, delay)
            for day, morning in ((1, 10), (2, 20), (3, 40)) for hour, delay in ((6, morning), (18, 5 + morning // 2))]
    rows.append(("SBGR", "Brasil", dt.datetime(2024, 1, 4, 6), 6, 99))
    wide = spark.createDataFrame(rows, "icao_origem string, pais_origem string, partida_prevista timestamp_ntz, hora_partida_prevista int, atraso_partida_min int")
    row = R.evening_delay_inheritance(wide, 3).first()
    assert (row["dias"], row["minutos_herdados"], row["correlacao"]) == (3, pytest.approx(0.5), pytest.approx(1))
    assert R.evening_delay_inheritance(wide, 4).count() == 0


def test_missed_connections_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(240):
        start = base + dt.timedelta(minutes=i * 37 % 1400)
        late = dt.timedelta(minutes=i * 13 % 90)
        rows.append(("TAM" if i % 3 else None, "ABC"[i % 3 - 1], "BCAD"[i % 4], start, start + late, start + dt.timedelta(minutes=60), start + dt.timedelta(minutes=60) + late, True, False))
    names = ["icao_empresa", "icao_origem", "icao_destino", "partida_prevista", "partida_real", "chegada_prevista", "chegada_real"]
    schema = ", ".join(f"{n} {'string' if n.startswith('icao') else 'timestamp_ntz'}" for n in names) + ", voo_realizado boolean, atraso_fora_de_faixa boolean"
    want = {}
    for a in rows:
        for b in rows:
            wait = (b[3] - a[5]).total_seconds() / 60
            if a[0] and a[0] == b[0] and a[2] == b[1] and b[2] != a[1] and 45 <= wait <= 180:
                pair = want.setdefault((a[2], a[0]), [0, 0])
                pair[0] += 1
                pair[1] += (b[4] - a[6]).total_seconds() < 1800
    got = {(r["icao_aeroporto"], r["icao_empresa"]): [r["conexoes"], r["perdidas"]] for r in R.missed_connections(spark.createDataFrame(rows, schema)).collect()}
    assert got == want and sum(missed for _, missed in want.values()) > 0
