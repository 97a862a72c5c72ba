"""Peers and alerts of tickers against plain versions, on made-up candles."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from stratum.operators.alerts import ticker_alerts
from stratum.operators.peers import ticker_peers

DAY = dt.date(2024, 1, 1)


def _daily(spark, closes):
    rows = [(t, DAY + dt.timedelta(i), Decimal(c)) for t, series in closes.items() for i, c in series.items()]
    return spark.createDataFrame(rows, "ticker string, time date, close decimal(18,2)")


@pytest.mark.parametrize("block", [3, 256])
def test_peers_equal_pairwise_correlations(spark, block):
    draw, market = random.Random(1), [random.Random(7 + i).gauss(0, 0.03) for i in range(40)]
    closes = {}
    for t in range(12):
        price, series = 1000.0, {}
        for i in range(40):
            price *= 1 + market[i] * (t % 4) + draw.gauss(0, 0.01)
            if draw.random() < 0.9:
                series[i] = f"{price:.2f}"
        closes[f"T{t:02d}"] = series
    # Never moves; always doubles; too few days; the same as another at ten times the price.
    closes |= {"FLAT": {i: "5.00" for i in range(40)}, "FEW": {i: str(i + 1) for i in range(8)}, "DBL": {i: str(2**i) for i in range(30)}}
    closes["TEN"] = {i: str(Decimal(c) * 10) for i, c in closes["T03"].items()}
    returns = {}
    for t, series in closes.items():
        days = sorted(series)
        returns[t] = {b: float(series[b]) / float(series[a]) - 1 for a, b in zip(days, days[1:])}
    expected = {}
    for a in returns:
        found = []
        for b in returns:
            days = sorted(returns[a].keys() & returns[b].keys())
            x, y = [returns[a][d] for d in days], [returns[b][d] for d in days]
            if a != b and len(days) >= 15 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-np.corrcoef(x, y)[0, 1], b, len(days)))
        expected |= {(a, b): (n, -r) for r, b, n in sorted(found)[:3]}
    got = {(r.ticker, r.par): (r.dias, r.correlacao) for r in ticker_peers(_daily(spark, closes), 3, 15, block).collect()}
    assert got.keys() == expected.keys() and len(got) == 39
    assert all(got[pair] == (n, pytest.approx(r, abs=1e-9)) for pair, (n, r) in expected.items())


def test_alerts_on_silence_and_falls(spark):
    closes = {
        "ALL": {i: "1.00" for i in range(20)},
        # Silent from day 2 to 5, then to the end; four days at first are too few for a limit of five.
        "GAP": {0: "1.00", 1: "1.00", 6: "1.00", 12: "1.00", 13: "1.00"},
        # Falls over a missing day, then stays equal and falls twice.
        "SINK": {0: "9.00", 1: "9.50", 2: "9.00", 4: "8.00", 5: "7.00", 6: "6.00", 7: "6.00", 8: "5.00", 9: "4.00", **{i: "4.00" for i in range(10, 20)}},
    }
    got = {(r.ticker, r.alerta, (r.desde - DAY).days, (r.em - DAY).days, r.dias) for r in ticker_alerts(_daily(spark, closes), 5, 3).collect()}
    assert got == {("GAP", "sem_negocio", 6, 11, 5), ("GAP", "sem_negocio", 13, 18, 6), ("SINK", "queda", 1, 5, 4)}


def test_no_candles_no_peers_or_alerts(spark):
    none = _daily(spark, {"A": {0: "1.00"}}).limit(0)
    assert ticker_peers(none).count() == ticker_alerts(none).count() == 0
