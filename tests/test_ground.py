"""Ground reports on made-up flights, against plain loops over all of them."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from stratum.operators import ground as G
from stratum.operators import reports as R

START = dt.datetime(2025, 3, 1, 22)
SCHEMA = (
    "icao_empresa string, numero_voo string, icao_origem string, icao_destino string, partida_prevista timestamp_ntz, partida_real timestamp_ntz, "
    "chegada_real timestamp_ntz, atraso_partida_min int, atraso_chegada_min int, voo_realizado boolean, voo_cancelado boolean, "
    "partida_pontual boolean, atraso_fora_de_faixa boolean"
)


def _flights(seed=0, n=400):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        # Coarse minutes make ties likely; the odd second tests exact limits.
        planned = START + dt.timedelta(minutes=pick.randrange(0, 4000, 20), seconds=pick.choice([0, 0, 0, 1]))
        delay = pick.choice([None, -5, 0, 20, 90])
        status = pick.choice(["flown", "flown", "flown", "cancelled", None])
        rows.append((
            pick.choice(["TAM", "GLO", None]), str(i), pick.choice(["A", "A", "B", None]), pick.choice(["A", "B", "C", None]),
            pick.choice([planned, planned, planned, None]), None if delay is None else planned + dt.timedelta(minutes=delay),
            pick.choice([None, planned + dt.timedelta(minutes=pick.randrange(40, 400, 20))]), delay, pick.choice([None, 1, 50]),
            None if status is None else status == "flown", None if status is None else status == "cancelled",
            None if delay is None else delay <= 15, pick.random() < 0.1,
        ))
    return rows


def _named(rows):
    return [dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in rows]


@pytest.mark.parametrize("seed", [1, 2])
def test_turnarounds(spark, seed):
    rows = _flights(seed)
    flown = [f for f in _named(rows) if f["voo_realizado"] and not f["atraso_fora_de_faixa"] and f["icao_empresa"]]
    want = {}
    for d in flown:
        if d["icao_origem"] and d["partida_real"]:
            landed = [
                (a["chegada_real"], -1 if a["atraso_chegada_min"] is None else a["atraso_chegada_min"]) for a in flown
                if a["icao_empresa"] == d["icao_empresa"] and a["icao_destino"] == d["icao_origem"] != a["icao_origem"]
                and a["chegada_real"] and a["chegada_real"] < d["partida_real"]
            ]
            at, late = max(landed, default=(None, -1))
            want[d["numero_voo"]] = (at, at and (d["partida_real"] - at) // dt.timedelta(minutes=1), None if late == -1 else late)
    got = G.turnaround_times(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.numero_voo: (r.chegada_anterior, r.minutos_em_solo, r.atraso_chegada_anterior) for r in got} == want
    assert len(got) == len(want) and any(v[0] for v in want.values()) and any(v[0] is None for v in want.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_aircraft_on_ground(spark, seed):
    rows = _flights(seed)
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for f in _named(rows):
        if f["voo_realizado"]:
            for airport, at, side in ((f["icao_destino"], f["chegada_real"], 0), (f["icao_origem"], f["partida_real"], 1)):
                if airport and at:
                    days[airport, at.date()][at][side] += 1
    want = {}
    for key, moments in days.items():
        counts, now = [0], 0
        for at in sorted(moments):
            now += moments[at][0] - moments[at][1]
            counts.append(now)
        want[key] = (*(sum(m[i] for m in moments.values()) for i in (0, 1)), -min(counts), max(counts) - min(counts))
    got = {(r[0], r[1]): tuple(r)[2:] for r in G.aircraft_on_ground(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want and any(v[2] for v in want.values())


@pytest.mark.parametrize("gap,least,seed", [(120, 3, 1), (20, 2, 2), (45, 1, 3)])
def test_disruption_episodes(spark, gap, least, seed):
    rows = _flights(seed, 150)
    flights = [f for f in _named(rows) if f["icao_origem"] and f["partida_prevista"]]
    want = set()
    for airport in {f["icao_origem"] for f in flights}:
        own = [f for f in flights if f["icao_origem"] == airport]
        bad = sorted((f for f in own if f["voo_cancelado"] or f["partida_pontual"] is False), key=lambda f: f["partida_prevista"])
        spells = []
        for f in bad:
            if not spells or f["partida_prevista"] - spells[-1][-1]["partida_prevista"] > dt.timedelta(minutes=gap):
                spells.append([])
            spells[-1].append(f)
        for s in spells:
            if len(s) >= least:
                first, last = s[0]["partida_prevista"], s[-1]["partida_prevista"]
                cancelled = sum(bool(f["voo_cancelado"]) for f in s)
                want.add((airport, first, last, len(s) - cancelled, cancelled, sum(first <= f["partida_prevista"] <= last for f in own)))
    got = [tuple(r) for r in G.disruption_episodes(spark.createDataFrame(rows, SCHEMA), gap, least).collect()]
    assert set(got) == want and len(got) == len(want) > 1


def test_no_flights(spark):
    none = spark.createDataFrame([], SCHEMA)
    for report in (G.turnaround_times, G.aircraft_on_ground, G.disruption_episodes):
        assert report(none).collect() == []
    with pytest.raises(ValueError):
        G.disruption_episodes(none, 0)


def test_subtotals_tell_missing_values_from_totals(spark):
    month = dt.datetime(2025, 1, 1)
    rows = [("A", "P", month, 10, True, False), ("A", "P", month, 21, False, False), ("A", None, None, None, None, True), (None, "P", month, 0, True, None)]
    wide = spark.createDataFrame(
        rows, "nome_companhia string, icao_origem string, mes_referencia timestamp, atraso_partida_min int, partida_pontual boolean, voo_cancelado boolean"
    )
    got = {tuple(r)[:6]: tuple(r)[6:] for r in R.delay_subtotals(wide).collect()}
    assert got[None, None, None, False, False, False] == (4, 10.33, 33.33, 25.0)
    assert got["A", None, None, True, False, False] == (3, 15.5, 50.0, 33.33)
    assert got["A", None, None, True, True, True] == got["A", None, None, True, True, False] == (1, None, None, 100.0)
    assert got[None, None, None, True, False, False] == (1, 0.0, 0.0, 0.0)
    assert got[None, "P", month, False, True, True] == (3, 10.33, 33.33, 0.0)
    for level in {k[3:] for k in got}:
        assert sum(v[0] for k, v in got.items() if k[3:] == level) == 4
    assert len({k[3:] for k in got}) == 8


def test_network_size_over_spans_of_days(spark, scratch):
    pick = random.Random(4)
    day = dt.date(2025, 2, 20)
    rows = [(pick.choice(["TAM", "GLO"]), f"R{int(pick.random() ** 2 * 900)}", day + dt.timedelta(pick.choice([0, 1, 2, 9, 10, 40])), True) for _ in range(4000)]
    odd = [(None, "R1", day, True), ("TAM", None, day, True), ("TAM", "X", None, True), ("TAM", "X", day, False), ("TAM", "X", day, None)]
    fact = spark.createDataFrame(rows + odd, "icao_empresa string, rota string, partida_prevista_data date, voo_realizado boolean")
    R.daily_route_summaries(fact).write.parquet(scratch)
    for span in (1, 3, 28):
        got = R.network_size(spark.read.parquet(scratch), span).collect()
        assert {(r.icao_empresa, r.dia) for r in got} == {(r[0], r[2]) for r in rows}
        for r in got:
            inside = [f[1] for f in rows if f[0] == r.icao_empresa and 0 <= (r.dia - f[2]).days < span]
            exact = len(set(inside))
            assert r.voos == len(inside) and abs(r.rotas - exact) <= -(-exact // 20)
