"""A lake of quotes from landed files: load, failures, silver reload, SQL over
its layers. Every record here is made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratum.plans import ingest as I
from stratum.plans import lake as LK
from stratum.plans import pipelines as P
from stratum.sources import landing as L
from tests.quote_records import record


def _landed(spark, root, files, at):
    """A manifest of files written below ``root`` from {year: lines}."""
    rows = []
    folder = f"{root.replace('file:', '')}/{at:%Y%m%d}"
    os.makedirs(folder)
    for year, lines in files.items():
        name = f"COTAHIST_A{year}.TXT"
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.writelines(f"{line}\n" for line in lines)
        rows.append((f"{folder}/{name}", f"ano={year}/{name}", at, "r"))
    return spark.createDataFrame(rows, L.MANIFEST_SCHEMA)


GOOD = [
    record(volume=100),
    record(volume=100),
    record(ticker="PETR4", volume=100),
    record(ticker="ODDF", market="020", volume=100),
    # Opens below its low: loads, but is no candle.
    record(ticker="INV3", open=400, volume=100),
]


def test_quotes_load_reload_and_reconcile(spark, scratch):
    lake = f"{scratch}/lake"
    first = _landed(spark, scratch, {2024: GOOD}, dt.datetime(2024, 2, 1))
    with pytest.raises(ValueError, match="blank"):
        P.load_quote_years(spark, first, lake, 2024, 2024, prefixes=["TEST", " "])
    assert not os.path.exists(lake.replace("file:", ""))
    only_silver = P.load_quote_years(spark, first, lake, 2024, 2024, run_gold=False).first()
    assert (only_silver.status, only_silver.silver_rows, only_silver.candles_refreshed) == ("succeeded", 4, False)
    assert P.load_quote_years(spark, first, lake, 2024, 2024).first().candles_refreshed

    names = ["year", "trades", "silver", "repeated", "other_market", "invalid", "candles", "unexplained"]
    assert [tuple(r) for r in LK.reconcile_quote_layers(spark, lake).select(names).collect()] == [(2024, 5, 4, 1, 1, 1, 2, 0)]
    found = LK.lake_query(spark, lake, "SELECT DISTINCT ticker FROM gold.candles ORDER BY ticker", max_rows=1)
    assert [tuple(r) for r in found.collect()] == [("PETR4", True)]

    # A corrected snapshot reaches silver, but no candle yet.
    later = _landed(spark, scratch, {2024: [record(close=1600, volume=100)]}, dt.datetime(2024, 3, 1))
    I.write_quote_bronze(I.load_quote_files(spark, later), P.quote_layer_paths(lake)["bronze"])
    with pytest.raises(ValueError, match="2025"):
        P.reload_silver_years(spark, lake, 2024, 2025)
    assert P.read_silver(spark, P.quote_layer_paths(lake)["silver"]).count() == 4
    assert tuple(P.reload_silver_years(spark, lake, 2024, 2024).first()) == (2024, 1, "succeeded")
    assert [tuple(r) for r in LK.reconcile_quote_layers(spark, lake).select(names).collect()] == [(2024, 1, 1, 0, 0, 0, 0, 1)]

    # A snapshot that cannot be parsed leaves the old rows.
    broken = _landed(spark, scratch, {2024: [record()]}, dt.datetime(2024, 4, 1))
    I.write_quote_bronze(I.load_quote_files(spark, broken), P.quote_layer_paths(lake)["bronze"])
    assert tuple(P.reload_silver_years(spark, lake, 2024, 2024).first()) == (2024, None, "failed")
    assert P.read_silver(spark, P.quote_layer_paths(lake)["silver"]).count() == 1


def test_load_failures_name_every_violation(spark, scratch):
    files = {
        2021: [],
        2022: ["00" + " " * 243],
        2023: GOOD[:1],
        2024: GOOD,
        2025: [record(volume=100), "01", record(), "", record(close=0), "XX" + " " * 243, record(high=100, volume=100), "99"],
    }
    manifest = _landed(spark, scratch, files, dt.datetime(2025, 2, 1))
    rows = P.quote_load_failures(spark, manifest, (2020, 2025)).collect()
    assert {(r.year, r.step, r.violation, r.lines, r.first_line) for r in rows} == {
        (2020, "raw_gate", "missing_input", 0, None),
        (2021, "raw_gate", "empty_file", 0, None),
        (2021, "bronze_gate", "no_trades", 0, None),
        (2022, "bronze_gate", "no_trades", 0, None),
        (2025, "raw_gate", "bad_width", 2, 2),
        (2025, "raw_gate", "blank", 1, 4),
        (2025, "raw_gate", "bad_type", 1, 6),
        (2025, "bronze_gate", "bad_price", 1, 5),
        (2025, "bronze_gate", "bad_range", 1, 7),
        (2025, "silver_load", "unparsed", 2, 3),
    }
    assert len(rows) == 10


def test_bad_lines_are_set_aside_and_the_rest_loads(spark, scratch):
    bad = ["01", record(), "", record(close=0), "XX" + " " * 243, record(high=100, volume=100)]
    files = {2022: bad[:2], 2023: GOOD, 2024: [bad[0], *GOOD[:2], *bad[1:], *GOOD[2:], "99".ljust(245)]}
    older = _landed(spark, scratch, {2023: [record(ticker="OLD3", volume=1), ""]}, dt.datetime(2024, 2, 1))
    manifest = older.unionByName(_landed(spark, scratch, files, dt.datetime(2025, 2, 1)))
    lake, plain = f"{scratch}/lake", f"{scratch}/plain"
    for _ in range(2):
        report = P.load_sound_quotes(spark, manifest, lake, (2020, 2025)).collect()
        assert {tuple(r) for r in report} == {(2022, 0, 2), (2023, 4, 0), (2024, 4, 6)}
    P.load_quote_years(spark, manifest, plain, 2023, 2023, run_gold=False)
    columns = ["ticker", "data_pregao", "tipo_mercado", "preco_abertura", "preco_fechamento", "volume_total", "entity_id"]
    silver = P.read_silver(spark, P.quote_layer_paths(lake)["silver"])
    years = [sorted(map(tuple, silver.filter(F.col("year") == y).select(columns).collect())) for y in (2023, 2024)]
    assert years[0] == years[1]
    quarantine = spark.read.parquet(f"{lake}/quarantine/cotacoes_historicas").filter("year = 2024").orderBy("line_no").collect()
    assert [(r.line_no, r.content) for r in quarantine] == list(zip((1, 4, 5, 6, 7, 8), bad))
    assert [r.violations for r in quarantine] == [["bad_width"], ["unparsed"], ["blank"], ["bad_price", "unparsed"], ["bad_type"], ["bad_range"]]


def test_loose_partition_folders_are_one_dataset(spark, scratch):
    lake = f"{scratch}/lake"
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{lake}/silver")
    assert [tuple(r)[:3] for r in LK.lake_inventory(spark, lake).collect()][0][:2] == ("silver", "data")
    assert LK.lake_query(spark, lake, "SELECT id FROM silver.data WHERE part = 1").count() == 2
    spark.range(1).write.parquet(f"{lake}/silver/named")
    assert [r.dataset for r in LK.lake_inventory(spark, lake).collect()] == ["named"]
