"""Landed files: byte-level raw lines, quote bronze snapshots, manifests and
delimited registry files. Every file here is made up for the test."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from stratum.plans import ingest as I
from stratum.plans import pipelines as P
from stratum.plans.quotes import raw_line_violation
from stratum.sources import landing as L
from tests.quote_records import record


def _local(path):
    return path.replace("file:", "")


def _write(root, name, data: bytes):
    os.makedirs(_local(root), exist_ok=True)
    p = os.path.join(_local(root), name)
    with open(p, "wb") as f:
        f.write(data)
    return p


def _manifest(spark, rows):
    files = spark.read.option("lineSep", "\n").text([r[0] for r in rows]).select(F.col("_metadata.file_path").alias("path")).distinct()
    meta = spark.createDataFrame(
        [(os.path.basename(p), s, t, r) for p, s, t, r in rows], "_name string, source_file string, ingested_at timestamp, run_id string"
    )
    return files.join(meta, F.element_at(F.split("path", "/"), -1) == F.col("_name")).drop("_name")


def test_raw_lines_are_judged_on_bytes(spark, scratch):
    rec = record().encode()
    land = f"{scratch}/raw"
    _write(land, "ok.TXT", b"00" + b" " * 243 + b"\r\n" + rec + b"\n" + b"99" + b" " * 243)
    _write(land, "ff.TXT", b"\xff\xff" + b" " * 243 + b"\n")
    _write(land, "blank.TXT", rec + b"\n\n")
    _write(land, "short.TXT", b"01\n")
    _write(land, "xx.TXT", b"XX" + b" " * 243 + b"\n")
    lines = L.scan_lines(spark, [_local(land)])
    got = {}
    for r in lines.select(F.element_at(F.split("_path", "/"), -1).alias("f"), raw_line_violation(F.col("content")).alias("v")).collect():
        if r["v"]:
            got[r["f"]] = r["v"]
    assert got == {"ff.TXT": "bad_type", "blank.TXT": "blank", "short.TXT": "bad_width", "xx.TXT": "bad_type"}


def test_quote_bronze_load_keeps_snapshots_and_is_idempotent(spark, scratch):
    land = f"{scratch}/landing"
    p1 = _write(f"{land}/a", "COTAHIST_A2024.TXT", (record() + "\r\n" + "\n" + record(ticker="PETR4") + "\n").encode())
    p2 = _write(f"{land}/b", "COTAHIST_A2024.TXT", (record(close=1600) + "\n").encode())
    p3 = _write(f"{land}/c", "COTAHIST_D29122025.TXT", (record() + "\n").encode())
    t1, t2 = dt.datetime(2024, 2, 1, 2, 0), dt.datetime(2024, 3, 1, 2, 30, 5)
    m1 = _manifest(spark, [(p1, "ano=2024/COTAHIST_A2024.TXT", t1, "run1"), (p3, "diario/COTAHIST_D29122025.TXT", t1, "run1")])
    m2 = _manifest(spark, [(p2, "ano=2024/COTAHIST_A2024.TXT", t2, "run2")])
    root = f"{scratch}/bronze"
    I.write_quote_bronze(I.load_quote_files(spark, m1), root)
    I.write_quote_bronze(I.load_quote_files(spark, m2), root)
    I.write_quote_bronze(I.load_quote_files(spark, m1), root)  # a retry of the first load
    rows = I.read_quote_bronze(spark, root).collect()
    assert len(rows) == 5
    labels = {(r["year"], r["_ingested_date"]) for r in rows}
    assert labels == {(2024, "2024-02-01_02-00-00"), (2024, "2024-03-01_02-30-05"), (None, "2024-02-01_02-00-00")}
    contents = sorted(len(r["content"]) for r in rows if r["_dag_run_id"] == "run1")
    assert contents == [0, 245, 245, 246]


def test_file_manifest_matches_file_bytes(spark, scratch):
    data = (record() + "\n" + record(ticker="X") + "\n").encode()
    p = _write(f"{scratch}/m", "COTAHIST_A2024.TXT", data)
    m = _manifest(spark, [(p, "ano=2024/COTAHIST_A2024.TXT", dt.datetime(2024, 1, 3), "r")])
    rows = I.file_manifest(spark, m).collect()
    one = [r for r in rows if r["source_file"]][0]
    assert one["bytes"] == len(data) and one["lines"] == 2
    assert one["sha256_16"] == hashlib.sha256(data).hexdigest()[:16]
    total = [r for r in rows if r["source_file"] is None][0]
    assert total["bytes"] == len(data) and total["sha256_16"] is None


def test_file_digests_across_splits_and_batches(spark, scratch):
    rows = [(record(volume=i) + "\r\n" * (i % 3 == 0) + "\n").encode() for i in range(400)]
    bodies = {
        "long": b"".join(rows), "open": b"".join(rows)[:-1], "empty": b"", "feed": b"\n", "feeds": b"\n\n\n", "bytes": b"\xff\x00\r\n\n\xfe", "one": b"x",
    }
    files = [(f"file://{_write(f'{scratch}/digests', name, body)}", name, dt.datetime(2024, 1, 3), "r") for name, body in bodies.items()]
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        got = {r.source_file: (r.lines, r.bytes, r.sha256_16) for r in I.file_manifest(spark, spark.createDataFrame(files, L.MANIFEST_SCHEMA)).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    total = got.pop(None)
    counted = {name: body.count(b"\n") + (body[-1:] not in (b"", b"\n")) for name, body in bodies.items()}
    assert got == {name: (counted[name], len(body), hashlib.sha256(body).hexdigest()[:16]) for name, body in bodies.items()}
    assert total[:2] == (sum(counted.values()), sum(map(len, bodies.values())))


FLIGHT_HEADER = '"ICAO Empresa Aérea";"Número Voo";"Código Autorização (DI)";"Código Tipo Linha";"ICAO Aeródromo Origem";"ICAO Aeródromo Destino";"Partida Prevista";"Partida Real";"Chegada Prevista";"Chegada Real";"Situação Voo";"Código Justificativa"'


def test_flight_csv_preamble_header_and_quotes(spark, scratch):
    body = "\ufeffAtualizado em: 08/02/2025\n" + FLIGHT_HEADER + "\n"
    body += '"AAA";"0012";"0";"N";"SBGR";"SBRJ";"2025-01-10 10:00:00";"null";;"";"REALIZADO";"N/A"\n'
    body += ';"A""B";"0";"N";"SBGR";"SBRJ";"2025-01-10 10:00:00";"null";"x";"y";"CANCELADO";"XS"\n'
    p = _write(f"{scratch}/vra", "voos_2025_01.csv", body.encode("utf-8"))
    m = _manifest(spark, [(p, "voos_2025_01.csv", dt.datetime(2025, 2, 8), "r")])
    rows = sorted(I.ingest_flight_files(spark, m).collect(), key=lambda r: r["numero_voo"])
    assert len(rows) == 2
    assert rows[0]["numero_voo"] == "0012" and rows[0]["chegada_prevista"] is None and rows[0]["chegada_real"] is None
    assert rows[0]["partida_real"] == "null" and rows[0]["_arquivo_origem"] == "voos_2025_01.csv"
    assert rows[1]["icao_empresa"] is None and rows[1]["numero_voo"] == 'A"B'


def test_flight_csv_missing_headers_name_every_one(spark, scratch):
    header = FLIGHT_HEADER.replace('"Partida Real";', "").replace(';"Código Justificativa"', "")
    p = _write(f"{scratch}/bad", "voos_2025_02.csv", ("x\n" + header + "\n").encode())
    m = _manifest(spark, [(p, "voos_2025_02.csv", dt.datetime(2025, 3, 8), "r")])
    with pytest.raises(ValueError) as err:
        I.ingest_flight_files(spark, m)
    assert "Partida Real" in str(err.value) and "Código Justificativa" in str(err.value)


def test_latin1_registry_keeps_accents_and_second_marks(spark, scratch):
    body = "Atualizado em: 02/12/2025\nCódigo OACI;CIAD;Nome;Município;UF;Município Servido;UF Servido;Latitude;Longitude;Altitude;Situação\n"
    body += "SBXX;SP01;São Tomé;Açu;São Paulo;;;09°52'06\"S;040°56'22\"W;193,0;ATIVO\n"
    p = _write(f"{scratch}/aer", "aerodromos.csv", body.encode("iso-8859-1"))
    m = _manifest(spark, [(p, "aerodromos.csv", dt.datetime(2025, 12, 2), "r")])
    rows = I.ingest_airport_registry(spark, m).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["nome"] == "São Tomé" and r["latitude"] == "09°52'06\"S" and r["municipio_servido"] is None and r["altitude"] == "193,0"


def test_year_partitions_are_replaced_and_others_kept(spark, scratch):
    root = f"{scratch}/silver"
    schema = "year int, ticker string, v int"
    P.write_silver_years(spark.createDataFrame([(2023, "A", 1), (2024, "A", 1)], schema), root)
    P.write_silver_years(spark.createDataFrame([(2024, "A", 2), (2024, "B", 2)], schema), root)
    rows = sorted((r["year"], r["ticker"], r["v"]) for r in spark.read.parquet(root).collect())
    assert rows == [(2023, "A", 1), (2024, "A", 2), (2024, "B", 2)]


def test_candle_partitions_of_other_tickers_survive(spark, scratch):
    root = f"{scratch}/candles"
    schema = "ticker string, timeframe string, time date, v int"
    d = dt.date(2024, 1, 2)
    P.write_candles(spark.createDataFrame([("PETR4", "1d", d, 1), ("VALE3", "1d", d, 1)], schema), root)
    P.write_candles(spark.createDataFrame([("VALE3", "1d", d, 2), ("VALE5", "1d", d, 2)], schema), root)
    rows = sorted((r["ticker"], r["v"]) for r in spark.read.parquet(root).collect())
    assert rows == [("PETR4", 1), ("VALE3", 2), ("VALE5", 2)]


def test_candle_refresh_over_a_lake_keeps_other_tickers(spark, scratch):
    from decimal import Decimal

    lake = f"{scratch}/lake"
    paths = P.quote_layer_paths(lake)
    schema = (
        "year int, data_pregao date, ticker string, tipo_mercado string, preco_abertura decimal(18,2), preco_maximo decimal(18,2), "
        "preco_minimo decimal(18,2), preco_fechamento decimal(18,2), volume_total decimal(18,2), _ingested_at timestamp"
    )
    d = Decimal
    rows = [
        (2024, dt.date(2024, 1, 2), "VALE3", "010", d(10), d(12), d(9), d(11), d(100), dt.datetime(2024, 2, 1)),
        (2024, dt.date(2024, 1, 2), "PETR4", "010", d(10), d(12), d(9), d(11), d(100), dt.datetime(2024, 2, 1)),
    ]
    P.write_silver_years(spark.createDataFrame(rows, schema), paths["silver"])
    old = spark.createDataFrame(
        [("PETR4", "1d", dt.date(2023, 1, 2), "010", d(1), d(1), d(1), d(1), d(1), None, "old")],
        "ticker string, timeframe string, time date, tipo_mercado string, open decimal(18,2), high decimal(18,2), "
        "low decimal(18,2), close decimal(18,2), volume_total decimal(38,2), _ingested_at timestamp, _dag_run_id string",
    )
    P.write_candles(old, paths["gold"])
    written = P.refresh_candles(spark, lake, ["VALE"])
    assert {r["ticker"] for r in written.collect()} == {"VALE3"}
    all_rows = spark.read.parquet(paths["gold"]).collect()
    assert {(r["ticker"], r["timeframe"]) for r in all_rows} == {("PETR4", "1d"), ("VALE3", "1d"), ("VALE3", "1m")}


def test_flight_layer_refresh_documents_every_table(spark, scratch):
    flights_body = "\ufeffAtualizado em: 08/02/2025\n" + FLIGHT_HEADER + "\n"
    flights_body += '"AAA";"0001";"0";"N";"SBGR";"SBRJ";"2025-01-10 10:00:00";"2025-01-10 10:20:00";"2025-01-10 12:00:00";"2025-01-10 12:05:00";"REALIZADO";"N/A"\n'
    flights_body += '"ZZZ";"0002";"1";"X";"LPPT";"SBRJ";"null";"null";"null";"null";;"XS"\n'
    airports_body = "Atualizado em: 02/12/2025\nCódigo OACI;CIAD;Nome;Município;UF;Município Servido;UF Servido;Latitude;Longitude;Altitude;Situação\n"
    airports_body += "SBGR;SP01;Guarulhos;Guarulhos;São Paulo;;;23°26'08\"S;046°28'23\"W;749,3;ATIVO\n"
    airports_body += "SBRJ;RJ01;Santos Dumont;Rio de Janeiro;Rio de Janeiro;;;22°54'36\"S;043°09'47\"W;3,4;ATIVO\n"
    carriers_header = '"ICAO";"Estrangeira";"Razao";"Servico";"Cidade";"UF";"Ativa"\n'
    national_body = "\ufeffAtualizado em: 02/12/2025\n" + carriers_header + '"AAA";"AA";"ALFA";"REGULAR";"SP";"SP";"ATIVA"\n'
    foreign_body = "\ufeffAtualizado em: 02/12/2025\n" + carriers_header + '"FFF";;"FOXTROT";"REGULAR";"LISBOA";;"ATIVA"\n'
    t = dt.datetime(2025, 2, 8)
    land = f"{scratch}/land"
    fm = _manifest(spark, [(_write(f"{land}/v", "voos_2025_01.csv", flights_body.encode()), "voos_2025_01.csv", t, "r")])
    am = _manifest(spark, [(_write(f"{land}/a", "aerodromos.csv", airports_body.encode("iso-8859-1")), "aerodromos.csv", t, "r")])
    nm = _manifest(spark, [(_write(f"{land}/n", "empresas_nacionais.csv", national_body.encode()), "empresas_nacionais.csv", t, "r")])
    gm = _manifest(spark, [(_write(f"{land}/g", "empresas_estrangeiras.csv", foreign_body.encode()), "empresas_estrangeiras.csv", t, "r")])
    codes = spark.createDataFrame([("codigo_di", "0", "Regular")], "dominio string, codigo string, descricao string")
    lake = f"{scratch}/lake"
    first = {r["tabela"]: r["linhas"] for r in P.refresh_flight_layers(spark, fm, am, nm, gm, codes, lake).collect()}
    assert first["bronze.vra"] == first["silver.vra"] == 2
    assert first["gold.fato_voos"] == first["gold.obt_voos"] == 2
    assert first["silver.vra_quarentena"] == 1 and first["silver.empresas"] == 2 and first["gold.dim_aeroporto"] == 3
    again = {r["tabela"]: r["linhas"] for r in P.refresh_flight_layers(spark, fm, am, nm, gm, codes, lake).collect()}
    assert again == first
    # Another lake with one flight less and a later clock differs by that flight.
    less = f"{scratch}/less"
    P.refresh_flight_layers(spark, fm, am, nm, gm, codes, less, clock=dt.datetime(2030, 1, 1))
    same = P.flight_layer_changes(spark, lake, less).collect()
    assert {r["tabela"]: r["linhas_antes"] for r in same} == first and not any(r["mudou"] for r in same)
    spark.read.parquet(f"{lake}/silver/vra").filter("numero_voo = '0001'").write.mode("overwrite").parquet(f"{less}/silver/vra")
    changed = [tuple(r) for r in P.flight_layer_changes(spark, lake, less).filter("mudou").collect()]
    assert changed == [("silver.vra", 2, 1, 0, 1, True)]
    assert spark.read.parquet(f"{lake}/_catalog/table_comments").count() == len(P.FLIGHT_TABLES)
    docs = spark.read.parquet(f"{lake}/_catalog/column_docs").collect()
    assert len({(r["table_schema"], r["table_name"]) for r in docs}) == len(P.FLIGHT_TABLES)
    assert {(r["table_name"], r["column_name"]) for r in docs if not r["comment"]} == set()
    described = {(r["tabela"], r["coluna"]): r["comentario"] for r in P.data_dictionary(spark, lake).collect()}
    assert len(described) == len(docs) and "gold.dim_aeroporto" in described["gold.fato_voos", "icao_origem"]
    audit = spark.read.parquet(f"{lake}/_catalog/contract_audit").collect()
    assert len(audit) == 9 and all(r["aprovadas"] + r["reprovadas"] == 2 for r in audit)


def test_landed_raw_gate_names_the_first_failing_line(spark, scratch):
    rec = record().encode()
    land = f"{scratch}/gate"
    p1 = _write(land, "COTAHIST_A2024.TXT", rec + b"\n" + rec + b"\n" + b"XX" + b" " * 243 + b"\n" + b"\n")
    p2 = _write(land, "COTAHIST_A2023.TXT", rec + b"\n" + rec + b"\n")
    p3 = _write(land, "COTAHIST_A2022.TXT", b"01\n" + b"\xff\xff" + b" " * 243 + b"\n")
    t = dt.datetime(2024, 1, 3)
    m = _manifest(spark, [(p1, "ano=2024/COTAHIST_A2024.TXT", t, "r"), (p2, "ano=2023/COTAHIST_A2023.TXT", t, "r"),
                          (p3, "ano=2022/COTAHIST_A2022.TXT", t, "r")])
    got = {r["year"]: (r["line_no"], r["violation"]) for r in P.landed_raw_violations(spark, m).collect()}
    assert got == {2024: (3, "bad_type"), 2022: (1, "bad_width")}
    empty = _write(land, "COTAHIST_A2021.TXT", b"")
    # Paths may be spelled otherwise than the reader reports them.
    files = [(f"file://{p}", f"ano={y}/COTAHIST_A{y}.TXT", t, "r") for p, y in ((p1, 2024), (p2, 2023), (p3, 2022), (empty, 2021))]
    m = spark.createDataFrame(files, L.MANIFEST_SCHEMA)
    assert {r["year"] for r in P.landed_raw_gate(spark, m, (2020, 2024)).collect()} == {2020, 2021, 2022, 2024}
    report = {r["year"]: (r["line_no"], r["violation"], r["bytes"]) for r in P.landed_raw_report(spark, m, (2020, 2024)).collect()}
    assert report == {
        2024: (3, "bad_type", 245), 2022: (1, "bad_width", 2), 2021: (None, "empty_file", None), 2020: (None, "missing_input", None)
    }


def test_landed_raw_gate_counts_lines_across_splits(spark, scratch):
    rec = record().encode()
    body = (rec + b"\n") * 57 + b"XX" + b" " * 243 + b"\n" + (rec + b"\n") * 20
    p = _write(f"{scratch}/split", "COTAHIST_A2024.TXT", body)
    m = _manifest(spark, [(p, "ano=2024/COTAHIST_A2024.TXT", dt.datetime(2024, 1, 3), "r")])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert L.scan_lines(spark, L.manifest_paths(m)).select("_block").distinct().count() > 3
        got = [(r["line_no"], r["violation"]) for r in P.landed_raw_violations(spark, m).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(58, "bad_type")]


def test_every_line_below_the_header_is_data(spark, scratch):
    body = 'Atualizado; em: 01/01/2025\n' + FLIGHT_HEADER + '\n"AAA"\n\n"Partida Real";"Número Voo";"0"\n"BBB";"2"'
    p = _write(f"{scratch}/all", "voos_2025_03.csv", body.encode())
    m = spark.createDataFrame([(f"file://{p}", "voos_2025_03.csv", dt.datetime(2025, 4, 8), "r")], L.MANIFEST_SCHEMA)
    rows = I.ingest_flight_files(spark, m).collect()
    assert sorted((r["icao_empresa"], r["numero_voo"]) for r in rows) == [("AAA", None), ("BBB", "2"), ("Partida Real", "Número Voo")]
