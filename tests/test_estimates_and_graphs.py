"""Approximate answers against exact ones, reachability against brute force,
and the risk model against held-out flights."""

import collections
import math
import random

from pyspark.sql import functions as F

from stratum.operators import graph as G
from stratum.operators import reports as R
from stratum.operators import risk
from stratum.plans import flights


def test_delay_quantiles_within_rank_error(spark, sf_tables):
    fact = flights.fact(spark, sf_tables)
    est = {r["icao_origem"]: r for r in R.delay_quantiles(fact).collect()}
    values = collections.defaultdict(list)
    for r in fact.filter(F.col("atraso_partida_min").isNotNull()).select("icao_origem", "atraso_partida_min").collect():
        values[r[0]].append(r[1])
    assert set(est) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est[key][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_routes_within_relative_error(spark, sf_tables):
    wide = flights.wide(spark, sf_tables)
    est = {r["nome_companhia"]: r for r in R.distinct_routes(wide).collect()}
    exact = {
        r["nome_companhia"]: (r["voos"], r["rotas"])
        for r in wide.groupBy("nome_companhia").agg(F.count(F.lit(1)).alias("voos"), F.count_distinct("rota_icao").alias("rotas")).collect()
    }
    assert set(est) == set(exact)
    for k, (voos, rotas) in exact.items():
        assert est[k]["voos"] == voos
        assert abs(est[k]["rotas"] - rotas) <= math.ceil(0.05 * rotas)


def _bfs_all(edges):
    """Brute-force ancestors with fewest hops: BFS backwards from each target."""
    back = collections.defaultdict(set)
    for o, d in edges:
        back[d].add(o)
    out = {}
    for target in {d for _, d in edges}:
        seen, frontier, hops = {}, {target}, 0
        while frontier:
            hops += 1
            nxt = set()
            for n in frontier:
                for p in back[n]:
                    if p not in seen:
                        seen[p] = hops
                        nxt.add(p)
            frontier = nxt
        for p, h in seen.items():
            out[(target, p)] = h
    return out


def test_lineage_closure_matches_brute_force(spark):
    rnd = random.Random(7)
    nodes = [f"t{i}" for i in range(12)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(25)} | {("a", "b"), ("b", "c"), ("c", "a"), ("c", "c")}
    df = spark.createDataFrame(sorted(edges), "origem string, destino string")
    got = {(r["destino"], r["origem"]): r["saltos"] for r in G.ancestors(df).collect()}
    assert got == _bfs_all(edges)
    assert got[("a", "a")] == 3 and got[("c", "c")] == 1


def test_reachability_matches_brute_force(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "D"), ("E", "A"), ("D", None)]
    df = spark.createDataFrame(edges, "origem string, destino string")
    got = {r["node"]: r["hops"] for r in G.shortest_hops_from(df, "A").collect()}
    assert got == {"A": 0, "B": 1, "D": 1, "C": 2}


def test_risk_model_learns_planted_signal(spark):
    # Flights made up for the test: carrier AAA and evening departures are late
    # more often, so a model that learns anything ranks them higher.
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        carrier = rnd.choice(["AAA", "BBB", "CCC", "DDD"])
        hour = rnd.randrange(24)
        p = 0.7 if carrier == "AAA" or hour >= 20 else 0.1
        late = rnd.random() < p
        rows.append((carrier, f"{i:05d}", "SBGR", "SBRJ", "SBGR - SBRJ", f"2025-01-{1 + i % 28:02d} {hour:02d}:00:00", hour, "segunda", "Domestico", str(hour), float(late)))
    df = spark.createDataFrame(
        rows,
        "icao_empresa string, numero_voo string, icao_origem string, icao_destino string, rota_icao string, partida_prevista string, "
        "hora_partida_prevista int, dia_semana string, escopo_voo string, hora_txt string, atrasado double",
    ).withColumn("partida_prevista", F.col("partida_prevista").cast("timestamp_ntz"))
    held_out = F.col("numero_voo").cast("int") % 5 == 0
    model = risk.fit_delay_risk(df.filter(~held_out))
    scored = risk.score_delay_risk(model, df.filter(held_out)).collect()
    pos = [r["risco_atraso"] for r in scored if r["atrasado"]]
    neg = [r["risco_atraso"] for r in scored if not r["atrasado"]]
    wins = sum(1 for p in pos for n in neg if p > n) + 0.5 * sum(1 for p in pos for n in neg if p == n)
    assert wins / (len(pos) * len(neg)) > 0.75
