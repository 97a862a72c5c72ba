"""The stored delay report against one made afresh, on made-up flights."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.operators import flights as FL
from stratum.operators import modeling as M
from stratum.plans import corrections as CO

BRONZE = ", ".join(f"{c} {'timestamp' if c == '_ingerido_em' else 'string'}" for c in FL.BRONZE_COLUMNS)


def _rows(file, day, seed, n=60):
    """One load of a monthly file; seeds change some times and statuses."""
    rows = []
    for i in range(n):
        same, own = random.Random(f"{file}{i}"), random.Random(f"{file}{i}{seed}")
        if own.random() < 0.15:
            continue
        planned = dt.datetime(2025, same.choice([1, 2]), 5, 10) + dt.timedelta(minutes=30 * i)
        left = planned + dt.timedelta(minutes=(own if own.random() < 0.3 else same).choice([0, 10, 40, 100]))
        status = own.choice(["REALIZADO", "CANCELADO"]) if own.random() < 0.2 else "REALIZADO"
        row = (same.choice(["TAM", "GLO", None]), str(i), "0", "N", "SBGR", same.choice(["SBSP", None]), str(planned), str(left), "null", "null", status, "N/A", file, dt.datetime(2025, 3, day))
        rows += [row] * own.choice([1, 1, 2])
    # The same flight as in every other file: it stays while any file has it.
    return rows + [("AZU", "9", "0", "N", "SBGR", "SBSP", "2025-01-01 08:00:00", "2025-01-01 09:00:00", "null", "null", "REALIZADO", "N/A", file, dt.datetime(2025, 3, day))] * (seed % 2)


@pytest.fixture(scope="module")
def to_wide(spark):
    carriers = spark.createDataFrame([("TAM", "Uma", "nacional", "ATIVA")], "icao string, razao_social string, origem_cadastro string, situacao string")
    codes = spark.createDataFrame([], "dominio string, codigo string, descricao string")
    airports = spark.createDataFrame([], "icao string, nome string, municipio string, uf string")
    return lambda silver: M.wide_table(M.flight_fact(silver, carriers, codes, F.lit(None)), airports)


def _figures(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def test_moved_flights_are_those_no_other_row_tells_of(spark):
    def flights(*codes):
        return spark.createDataFrame([(c,) * len(M.DEDUPE_KEYS) for c in codes], ", ".join(f"{c} string" for c in M.DEDUPE_KEYS))

    moved = CO._moved_flights(flights("a", "b", "b", None), flights("b", "c", "c", "d"), flights("a", "d"))
    names = {tuple(r)[:2]: r.icao_empresa for r in flights("a", "b", "c", "d", None).select(*CO.row_digest(M.DEDUPE_KEYS), "icao_empresa").collect()}
    assert sorted((r._new, names[r._digest1, r._digest2]) for r in moved.collect()) == [(0, None), (1, "c")]
