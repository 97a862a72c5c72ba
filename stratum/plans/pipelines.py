"""End-to-end loads that write the lake's layers.

``load_quote_years``: raw gate -> bronze snapshot -> bronze gate -> silver,
per year, then candles only when every year succeeded.

``refresh_flight_layers``: bronze files -> silver mirror -> contract audit and
quarantine -> airport dimension -> fact -> wide table, each an idempotent
full refresh with column comments and table tags.

Each layer is written and read back before the next is built from it, so a
lost executor recomputes from the last written layer, not from raw files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import contract as K
from stratum.operators import flights as FL
from stratum.operators import modeling as M
from stratum.operators import quotes as QU
from stratum.operators import reloads as RL
from stratum.operators.candles import normalize_prefixes
from stratum.operators.dedupe import newest_snapshot
from stratum.operators.quality import row_digest
from stratum.plans import ingest as I
from stratum.plans import quotes as QP
from stratum.session import new_work_dir
from stratum.sources import landing as L
from stratum.sources import writers as W

MIN_YEAR, MAX_YEAR = 1986, 2030


def quote_layer_paths(lake_root: str) -> dict[str, str]:
    root = lake_root.rstrip("/")
    return {"bronze": f"{root}/bronze/cotacoes_historicas", "silver": f"{root}/silver/cotacoes_historicas", "gold": f"{root}/gold/candles"}


def landed_raw_gate(spark: SparkSession, manifest: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Years of the range failing the raw gate over landed files: a file with
    a failing line, an empty file, or no file at all."""
    year_of = F.regexp_extract(L.file_name("source_file"), r"COTAHIST_A(\d{4})", 1).try_cast("int")
    path = L.same_spelling(F.col("path")).alias("path")
    files = manifest.select(path, year_of.alias("year")).filter(F.col("year").between(*years))
    # The text source keeps each line's raw bytes, so byte widths are exact
    # even for bytes that are not UTF-8, and blank lines are kept.
    lines = L.scan_lines(spark, L.manifest_paths(manifest)) if files.limit(1).count() else None
    all_years = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    if lines is None:
        return all_years
    lines = lines.withColumn("_path", L.same_spelling(F.col("_path")))
    bad_lines = (
        lines.join(files.withColumnRenamed("path", "_path"), "_path")
        .filter(QP.raw_line_violation(F.col("content")).isNotNull())
        .select("year")
    )
    line_counts = lines.groupBy("_path").count()
    empty = files.join(line_counts, files["path"] == line_counts["_path"], "left_anti").select("year")
    missing = all_years.join(files.select("year"), "year", "left_anti")
    return bad_lines.unionByName(empty).unionByName(missing).distinct()


def landed_raw_violations(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """First failing line of every landed file with one, by file and 1-based
    line number, plus its violation and its length without a trailing CR.

    The text source gives no line numbers, so they are rebuilt: rows keep
    their order within a split, and an increasing id numbers them there; the
    lines before a split are the summed line counts of the file's earlier
    splits (a prefix sum over a file's splits, a handful of rows per file).
    The counting pass runs only for files that have a failing line.
    """
    lines = L.scan_lines(spark, L.manifest_paths(manifest)).withColumns(
        {"_id": F.monotonically_increasing_id(), "_path": L.same_spelling(F.col("_path"))}
    )
    bad = lines.withColumn("v", QP.raw_line_violation(F.col("content"))).filter(F.col("v").isNotNull())
    failing_files = bad.select("_path").distinct()
    splits = (
        lines.join(failing_files, "_path", "left_semi")
        .groupBy("_path", "_block")
        .agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    )
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_path", "_block", "_first_id", F.coalesce(before, F.lit(0)).alias("_before"))
    width = F.octet_length("content") - F.col("content").endswith("\r").cast("int")
    numbered = bad.join(offsets, ["_path", "_block"]).select(
        "_path", (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"), "v", width.alias("bytes")
    )
    first = numbered.groupBy("_path").agg(F.min(F.struct("line_no", "v", "bytes")).alias("f"))
    m = manifest.select(L.same_spelling(F.col("path")).alias("_path"), "source_file", "ingested_at")
    return first.join(m, "_path").select(
        F.regexp_extract(L.file_name("source_file"), r"COTAHIST_A(\d{4})", 1).try_cast("int").alias("year"),
        "source_file",
        F.date_format("ingested_at", "yyyy-MM-dd_HH-mm-ss").alias("ingested_date"),
        F.col("f.line_no").cast("bigint").alias("line_no"),
        F.col("f.v").alias("violation"),
        F.col("f.bytes").cast("bigint").alias("bytes"),
    )


def landed_raw_report(spark: SparkSession, manifest: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Why years of landed quote files fail the raw gate: each file's first
    failing line, files without a line, and years without a file. A year
    passes when it has no row. Needs no bronze table."""
    failing = landed_raw_violations(spark, manifest).filter(F.col("year").between(*years))
    files = manifest.select(
        L.same_spelling(F.col("path")).alias("path"),
        F.regexp_extract(L.file_name("source_file"), r"COTAHIST_A(\d{4})", 1).try_cast("int").alias("year"),
        "source_file",
        F.date_format("ingested_at", "yyyy-MM-dd_HH-mm-ss").alias("ingested_date"),
    ).filter(F.col("year").between(*years))
    with_lines = L.scan_lines(spark, L.manifest_paths(manifest)).select(L.same_spelling(F.col("_path")).alias("path")).distinct()
    empty = files.join(with_lines, "path", "left_anti").drop("path").withColumn("violation", F.lit("empty_file"))
    all_years = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    missing = all_years.join(files, "year", "left_anti").withColumn("violation", F.lit("missing_input"))
    return failing.unionByName(empty, allowMissingColumns=True).unionByName(missing, allowMissingColumns=True)


def write_silver_years(silver: DataFrame, silver_root: str) -> None:
    """Replace only the written years' partitions; other years stay."""
    W.write_partitions(silver.repartition("year", "ticker"), silver_root, ["year"])


def write_candles(candles: DataFrame, gold_root: str) -> None:
    """Rewrite each written ticker's partition whole, sorted by timeframe and
    time; other tickers stay. A ticker holds at most one daily candle per
    trading day, so a ticker partition is bounded by the calendar."""
    ordered = candles.repartition("ticker").sortWithinPartitions("ticker", "timeframe", "time")
    W.write_partitions(ordered, gold_root, ["ticker"])


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    return spark.read.option("basePath", silver_root).option("mergeSchema", "true").parquet(silver_root)


def _year_range(start_year: int, end_year: int) -> list[int]:
    if not (MIN_YEAR <= start_year <= end_year <= MAX_YEAR):
        raise ValueError(f"years must satisfy {MIN_YEAR} <= start <= end <= {MAX_YEAR}")
    return list(range(start_year, end_year + 1))


def _write_silver(spark: SparkSession, lake_root: str, years: list[int], run_id: str, loaded_at: dt.datetime | None) -> dict[int, int]:
    """Replace the years' silver quotes from their newest bronze snapshots and
    return the rows written. A year with an unreadable record is left out and
    keeps its old rows."""
    paths = quote_layer_paths(lake_root)
    clock = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    bronze = (
        spark.read.option("basePath", paths["bronze"])
        .schema("content string, _ingested_at timestamp, _source_file string, _dag_run_id string, year int, _ingested_date string")
        .parquet(paths["bronze"])
        .select("*", F.col("_metadata.file_name").alias("_bronze_file"))
        .filter(F.col("year").isin(*years))
    )
    # Counted, then written: keep the deduplicated quotes between the two
    # actions instead of parsing the snapshot twice.
    silver = QU.silver_quotes(QU.trade_records(newest_snapshot(bronze)), F.lit(run_id), clock, F.col("_bronze_file"))
    silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["year"]: r["count"] for r in silver.groupBy("year").count().collect()}
    if counts:
        write_silver_years(silver, paths["silver"])
    silver.unpersist()
    return counts


def load_quote_years(
    spark: SparkSession,
    manifest: DataFrame,
    lake_root: str,
    start_year: int,
    end_year: int,
    prefixes: Iterable[str] | str | None = None,
    run_id: str = QP.DEFAULT_RUN_ID,
    loaded_at: dt.datetime | None = None,
    run_gold: bool = True,
) -> DataFrame:
    """Load a range of years from landed files into bronze, silver and gold.

    A year failing a gate stops alone; ``quote_load_failures`` says why. With
    ``run_gold``, candles are refreshed when every year succeeded. A blank
    prefix is an error before anything is written. Returns one status row per
    year. A load that stopped can be started again with the same manifest: its
    snapshots carry the files' load time and are replaced.
    """
    years = _year_range(start_year, end_year)
    prefixes = normalize_prefixes(prefixes)
    paths = quote_layer_paths(lake_root)
    raw_failed = {r["year"] for r in landed_raw_gate(spark, manifest, (start_year, end_year)).collect()}
    raw_ok = [y for y in years if y not in raw_failed]

    bronze_gate: dict[int, bool] = {}
    silver_rows: dict[int, int] = {}
    if raw_ok:
        bronze = I.load_quote_files(spark, manifest).filter(F.col("year").isin(*raw_ok))
        I.write_quote_bronze(bronze, paths["bronze"])
        stored = I.read_quote_bronze(spark, paths["bronze"]).filter(F.col("year").isin(*raw_ok))
        trades = QU.trade_records(newest_snapshot(stored))
        years_df = spark.createDataFrame([(y,) for y in raw_ok], "year int")
        bronze_gate = {r["year"]: bool(r["passed"]) for r in QU.bronze_gate_counts(trades, years_df).collect()}
        gate_ok = [y for y in raw_ok if bronze_gate.get(y)]
        if gate_ok:
            silver_rows = _write_silver(spark, lake_root, gate_ok, run_id, loaded_at)

    refreshed = run_gold and all(y in silver_rows for y in years)
    if refreshed:
        candles = QP.candles_from_silver(read_silver(spark, paths["silver"]), prefixes, run_id)
        write_candles(candles, paths["gold"])
    return spark.createDataFrame(
        [
            (y, y not in raw_failed, bronze_gate.get(y), silver_rows.get(y), "succeeded" if y in silver_rows else "failed", refreshed)
            for y in years
        ],
        "year int, raw_gate_passed boolean, bronze_gate_passed boolean, silver_rows bigint, status string, candles_refreshed boolean",
    )


def reload_silver_years(
    spark: SparkSession,
    lake_root: str,
    start_year: int,
    end_year: int,
    run_id: str = QP.DEFAULT_RUN_ID,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the silver quotes of a range of years from the lake's bronze
    layer, without raw files or gates. Other years and all candles stay.

    A year without bronze rows is an error before anything is written; one that
    cannot be parsed keeps its old rows. Returns (year, silver_rows, status).
    """
    years = _year_range(start_year, end_year)
    bronze = I.read_quote_bronze(spark, quote_layer_paths(lake_root)["bronze"])
    stored = {r["year"] for r in bronze.filter(F.col("year").isin(*years)).select("year").distinct().collect()}
    if missing := [y for y in years if y not in stored]:
        raise ValueError(f"no bronze quotes for {missing}")
    rows = _write_silver(spark, lake_root, years, run_id, loaded_at)
    return spark.createDataFrame(
        [(y, rows.get(y), "succeeded" if y in rows else "failed") for y in years], "year int, silver_rows bigint, status string"
    )


def _judged_lines(spark: SparkSession, manifest: DataFrame, years: tuple[int, int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The years' landed files; their lines with ``_tests``, the violations
    found in each; and per split of a file, the lines before it, from which
    line numbers follow. Lines that fail the raw gate are not tested further,
    and neither are older snapshots of a year."""
    files = manifest.select(
        L.same_spelling(F.col("path")).alias("_path"),
        F.regexp_extract(L.file_name("source_file"), r"COTAHIST_A(\d{4})", 1).try_cast("int").alias("year"),
        "source_file",
        F.date_format("ingested_at", "yyyy-MM-dd_HH-mm-ss").alias("ingested_date"),
        "ingested_at",
    ).filter(F.col("year").between(*years))
    files = files.withColumn("_newest", F.col("ingested_date") == F.max("ingested_date").over(Window.partitionBy("year")))
    lines = L.scan_lines(spark, L.manifest_paths(manifest)).withColumns(
        {"_id": F.monotonically_increasing_id(), "_path": L.same_spelling(F.col("_path"))}
    )
    raw = QP.raw_line_violation(F.col("content"))
    lines = lines.join(files.select("_path", "_newest"), "_path").withColumn("_raw", raw)
    lines = lines.withColumn("_tested", F.col("_raw").isNull() & F.col("_newest") & F.col("content").startswith(QU.TRADE_TYPE))
    typed = QU.parse_trades_lenient(QU.parse_trades(lines).select(*lines.columns, "_parsed"))

    def found(step: str, test, name) -> Column:
        return F.when(test, F.struct(F.lit(step).alias("step"), name.alias("violation")))

    gate = [(name, test) for name, test in QU.gate_violations().items() if name != "unpriced_odd_lot"]
    tests = F.array_compact(F.array(
        found("raw_gate", F.col("_raw").isNotNull(), F.col("_raw")),
        *[found("bronze_gate", F.col("_tested") & test, F.lit(name)) for name, test in gate],
        found("silver_load", F.col("_tested") & ~F.col("_parsed"), F.lit("unparsed")),
    ))
    # Line numbers: the lines of a file's earlier splits plus the place in its own.
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_lines"), F.count_if("_tested").alias("_trades")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return files, typed.select(*lines.columns, tests.alias("_tests")), splits


def _line_number() -> Column:
    return F.col("_before") + F.col("_id") - F.col("_first") + 1


def quote_load_failures(spark: SparkSession, manifest: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Why years of landed quote files fail to load: one row per file and
    violation with the number of its lines and the first of them.

    All tests run, also those that a load would not reach. A year without a
    row loads.
    """
    files, lines, splits = _judged_lines(spark, manifest, years)
    failing = (
        lines.select("_path", "_block", "_id", F.explode("_tests").alias("_test"))
        .groupBy("_path", "_block", "_test")
        .agg(F.count("*").alias("lines"), F.min("_id").alias("_id"))
        .join(splits, ["_path", "_block"])
        .groupBy("_path", "_test")
        .agg(F.sum("lines").alias("lines"), F.min(_line_number()).alias("first_line"))
        .join(files, "_path")
        .select("year", "source_file", "ingested_date", "_test.*", "lines", "first_line")
    )

    def without_lines(rows: DataFrame, step: str, violation: str) -> DataFrame:
        return rows.withColumns({"step": F.lit(step), "violation": F.lit(violation), "lines": F.lit(0).cast("bigint")})

    counted = files.join(splits.groupBy("_path").agg(F.sum("_trades").alias("_trades")), "_path", "left")
    empty = counted.filter("_trades is null").select("year", "source_file", "ingested_date")
    untraded = counted.groupBy("year").agg(F.coalesce(F.sum("_trades"), F.lit(0)).alias("n")).filter("n = 0").select("year")
    all_years = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    for rows in (
        without_lines(empty, "raw_gate", "empty_file"),
        without_lines(all_years.join(files, "year", "left_anti"), "raw_gate", "missing_input"),
        without_lines(untraded, "bronze_gate", "no_trades"),
    ):
        failing = failing.unionByName(rows, allowMissingColumns=True)
    return failing


def load_sound_quotes(
    spark: SparkSession,
    manifest: DataFrame,
    lake_root: str,
    years: tuple[int, int],
    run_id: str = QP.DEFAULT_RUN_ID,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load the sound trade lines of every year into silver and set bad lines
    aside, where ``load_quote_years`` would stop the year.

    A line is bad if ``quote_load_failures`` counts it. Each year uses its
    newest files. ``quarantine/cotacoes_historicas`` holds every bad line with
    its file, number and violations, by year and load time: loading a file
    again replaces its lines. A year without a sound line writes no quotes.
    Returns the quotes loaded and the lines quarantined per year with a file.
    """
    files, lines, splits = _judged_lines(spark, manifest, years)
    lines = lines.filter("_newest").join(files.drop("_newest"), "_path")
    quarantine = f"{lake_root.rstrip('/')}/quarantine/cotacoes_historicas"
    bad = lines.filter(F.size("_tests") > 0).join(splits, ["_path", "_block"]).select(
        "year", "source_file", F.col("ingested_date").alias("_ingested_date"), _line_number().alias("line_no"), "content",
        F.col("_tests.violation").alias("violations"),
    )
    W.write_partitions(bad, quarantine, ["year", "_ingested_date"])
    sound = lines.filter(F.col("_tested") & (F.size("_tests") == 0)).select(
        "content", "year", F.col("ingested_at").alias("_ingested_at"), F.col("source_file").alias("_source_file")
    )
    clock = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    silver = quote_layer_paths(lake_root)["silver"]
    write_silver_years(QU.silver_quotes(sound, F.lit(run_id), clock, F.lit(None).cast("string")), silver)

    def rows(path: str, schema: str, name: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path).groupBy("year").agg(F.count("*").alias(name))

    newest = files.filter("_newest").select("year", F.col("ingested_date").alias("_ingested_date")).distinct()
    set_aside = spark.read.schema("line_no bigint, year int, _ingested_date string").parquet(quarantine)
    return (
        newest.join(rows(silver, "ticker string, year int", "loaded"), "year", "left")
        .join(set_aside.join(newest, ["year", "_ingested_date"], "left_semi").groupBy("year").agg(F.count("*").alias("quarantined")), "year", "left")
        .select("year", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "quarantined")])
    )


def refresh_candles(
    spark: SparkSession,
    lake_root: str,
    prefixes: Iterable[str] | str | None = None,
    run_id: str = QP.DEFAULT_RUN_ID,
) -> DataFrame:
    """Rebuild the candles of the chosen ticker prefixes from all silver
    quotes of the lake and rewrite those tickers' partitions; other tickers,
    and tickers left without valid quotes, keep their candles. Returns the
    candles written."""
    paths = quote_layer_paths(lake_root)
    loaded_at = F.lit(dt.datetime.now(dt.timezone.utc))
    write_candles(QP.candles_from_silver(read_silver(spark, paths["silver"]), prefixes, run_id, loaded_at), paths["gold"])
    # A written ticker's candles all carry this run's load time.
    return spark.read.parquet(paths["gold"]).filter(F.col("_ingested_at") == loaded_at)


# Column comments of the flight layers, in the language of their columns.
FLIGHT_COMMENTS = {
    "icao_empresa": "Código ICAO da companhia que operou o voo",
    "nome_companhia": "Nome registrado da companhia, ou um rótulo com o código quando ela não tem cadastro",
    "cadastro_companhia": "Cadastro em que a companhia foi encontrada: nacional ou estrangeira",
    "numero_voo": "Número do voo como publicado, com zeros à esquerda",
    "codigo_di": "Código de autorização do voo (dígito identificador)",
    "descricao_di": "Significado do código de autorização",
    "codigo_tipo_linha": "Letra que separa voos domésticos (N, C) de internacionais (I, G)",
    "descricao_tipo_linha": "Significado do código do tipo de linha",
    "escopo_voo": "Alcance do voo pelo tipo de linha: doméstico, internacional ou não classificado",
    "icao_origem": "Código ICAO do aeródromo de onde o voo parte",
    "icao_destino": "Código ICAO do aeródromo aonde o voo chega",
    "rota": "Trecho voado, com os códigos ICAO de origem e destino",
    "rota_icao": "Trecho voado, com os códigos ICAO de origem e destino",
    "partida_prevista": "Data e hora locais em que a partida estava programada",
    "partida_prevista_data": "Dia em que a partida estava programada",
    "partida_prevista_hora": "Horário local (HH:mm) em que a partida estava programada",
    "partida_real": "Data e hora locais em que o voo partiu de fato",
    "partida_real_data": "Dia em que o voo partiu de fato",
    "partida_real_hora": "Horário local (HH:mm) em que o voo partiu de fato",
    "chegada_prevista": "Data e hora locais em que a chegada estava programada",
    "chegada_prevista_data": "Dia em que a chegada estava programada",
    "chegada_prevista_hora": "Horário local (HH:mm) em que a chegada estava programada",
    "chegada_real": "Data e hora locais em que o voo chegou de fato",
    "chegada_real_data": "Dia em que o voo chegou de fato",
    "chegada_real_hora": "Horário local (HH:mm) em que o voo chegou de fato",
    "hora_partida_prevista": "Hora do dia, de 0 a 23, da partida programada",
    "dia_semana": "Nome do dia em partida_prevista_data, sem acento",
    "mes_referencia": "partida_prevista_data truncada ao mês, para os relatórios mensais",
    "atraso_partida_min": "Minutos inteiros entre a partida programada e a real; nulo quando não há como medir",
    "atraso_chegada_min": "Minutos inteiros entre a chegada programada e a real; nulo quando não há como medir",
    "minutos_recuperados": "Minutos de atraso na partida que o voo compensou até a chegada",
    "atraso_fora_de_faixa": "Se algum dos atrasos sai da faixa plausível, de -120 a 1440 minutos",
    "partida_pontual": "Se o voo partiu com até 15 minutos de atraso; nulo quando não há como medir",
    "chegada_pontual": "Se o voo chegou com até 15 minutos de atraso; nulo quando não há como medir",
    "situacao_voo": "Estado do voo como informado, por exemplo REALIZADO ou CANCELADO",
    "voo_cancelado": "Se o voo foi informado como CANCELADO",
    "voo_realizado": "Se o voo foi informado como REALIZADO",
    "codigo_justificativa": "Código do motivo informado para atraso ou cancelamento",
    "_arquivo_origem": "Nome do arquivo do qual a linha foi lida",
    "_ingerido_em": "Momento (UTC) em que o arquivo de origem foi carregado",
    "_transformado_em": "Momento lógico da execução que gerou a camada silver",
    "_processado_em": "Momento lógico da execução que gerou a camada gold",
    "_quarentenado_em": "Momento lógico da execução que separou o voo para quarentena",
    "motivos_quarentena": "Regras do contrato que o voo não cumpre, na ordem do contrato",
    "icao": "Código ICAO do aeródromo ou da companhia que a linha descreve",
    "ciad": "Código nacional de identificação do aeródromo",
    "nome": "Nome com que o aeródromo está registrado",
    "municipio": "Cidade em que o aeródromo fica",
    "uf": "Estado em que fica o aeródromo ou a sede da companhia",
    "municipio_servido": "Cidade que o aeródromo atende",
    "uf_servido": "Estado da cidade que o aeródromo atende",
    "latitude": "Posição norte-sul em graus, minutos e segundos",
    "longitude": "Posição leste-oeste em graus, minutos e segundos",
    "altitude": "Elevação em metros, como texto do cadastro",
    "situacao": "Estado do registro no cadastro, por exemplo ativo",
    "sigla_iata": "Código IATA de duas letras da companhia",
    "razao_social": "Nome jurídico da companhia",
    "servico": "Modalidade de transporte que a companhia presta",
    "cidade": "Município da sede da companhia",
    "dominio": "Coluna dos voos à qual o código pertence",
    "codigo": "Valor que aparece na coluna dos voos",
    "descricao": "Significado do valor codificado",
    "icao_aeroporto": "Código ICAO que identifica o aeroporto, único na tabela",
    "nome_aeroporto": "Nome registrado do aeroporto, ou um rótulo com o código quando não há nome",
    "municipio_aeroporto": "Cidade em que o aeroporto fica",
    "uf_aeroporto": "Estado em que o aeroporto fica",
    "pais_aeroporto": "Se o aeroporto fica no Brasil ou no exterior",
    "no_cadastro_anac": "Se o aeroporto consta do cadastro de aeródromos",
    "origem_cadastro": "Cadastro de onde a companhia vem: nacional ou estrangeira",
    "uf_nome": "Nome do estado em que o aeródromo fica",
    "uf_servido_nome": "Nome do estado da cidade que o aeródromo atende",
    "latitude_dms": "Posição norte-sul em graus, minutos e segundos",
    "longitude_dms": "Posição leste-oeste em graus, minutos e segundos",
    "altitude_m": "Elevação do aeródromo em metros",
    "empresa_no_cadastro": "Se a companhia do voo consta de algum cadastro",
    "origem_no_cadastro": "Se o aeródromo de partida consta do cadastro",
    "destino_no_cadastro": "Se o aeródromo de chegada consta do cadastro",
    "nome_aeroporto_origem": "Nome do aeroporto de partida, ou um rótulo com o código",
    "municipio_origem": "Cidade do aeroporto de partida",
    "uf_origem": "Estado do aeroporto de partida",
    "pais_origem": "Se o voo parte do Brasil ou do exterior",
    "nome_aeroporto_destino": "Nome do aeroporto de chegada, ou um rótulo com o código",
    "municipio_destino": "Cidade do aeroporto de chegada",
    "uf_destino": "Estado do aeroporto de chegada",
    "pais_destino": "Se o voo chega ao Brasil ou ao exterior",
    "rota_municipios": "Trecho voado, com as cidades de origem e destino",
}
# The fact's airport codes lead to the airport dimension.
FACT_COMMENTS = FLIGHT_COMMENTS | {c: f"{FLIGHT_COMMENTS[c]} (chave de gold.dim_aeroporto)" for c in ("icao_origem", "icao_destino")}

# One-line description of each flight table, recorded as its table comment.
TABLE_COMMENTS = {
    "bronze.vra": "Monthly flight files as landed: every field as text, with source file and load time",
    "bronze.aerodromos": "Aerodrome registry as landed (ISO-8859-1 source), every field as text",
    "bronze.empresas_nacionais": "National carrier registry as landed",
    "bronze.empresas_estrangeiras": "Foreign carrier registry as landed",
    "silver.vra": "Typed mirror of the flights: parsed times, date and hour parts, delay minutes; one row per bronze row",
    "silver.empresas": "Both carrier registries in one table, tagged by source",
    "silver.aeroportos": "Typed aerodrome registry with numeric altitude",
    "silver.codigos": "Authorisation and line-type code descriptions",
    "silver.vra_quarentena": "Flights failing at least one contract rule, with the failed rules in order",
    "gold.dim_aeroporto": "One row per airport code seen in flights, enriched from the registry",
    "gold.fato_voos": "Deduplicated flights with masked delays, on-time flags, labels, scope and calendar columns",
    "gold.obt_voos": "The flight fact with origin and destination airport attributes, for reporting",
}

FLIGHT_TABLES = [
    "bronze.vra",
    "bronze.aerodromos",
    "bronze.empresas_nacionais",
    "bronze.empresas_estrangeiras",
    "silver.vra",
    "silver.empresas",
    "silver.aeroportos",
    "silver.codigos",
    "silver.vra_quarentena",
    "gold.dim_aeroporto",
    "gold.fato_voos",
    "gold.obt_voos",
]


def table_path(lake_root: str, name: str) -> str:
    layer, table = name.split(".")
    return f"{lake_root.rstrip('/')}/{layer}/{table}"


def _publish(spark: SparkSession, df: DataFrame, lake_root: str, name: str, comments: dict[str, str] | None = None) -> DataFrame:
    """Full refresh of one table (with column comments), read back so the
    next layer starts from the written files."""
    path = table_path(lake_root, name)
    W.refresh_table(W.with_comments(df, comments or {}), path)
    return spark.read.parquet(path)


def _catalog_tables(spark: SparkSession, lake_root: str, catalog: str, clock) -> None:
    """Column documentation, table tags and table comments of every written
    table, as metadata tables under ``_catalog``."""
    docs, tags, comments = [], [], []
    for name in FLIGHT_TABLES:
        layer, table = name.split(".")
        comments.append((catalog, layer, table, TABLE_COMMENTS[name]))
        schema = spark.read.parquet(table_path(lake_root, name)).schema
        for pos, f in enumerate(schema.fields, start=1):
            docs.append((catalog, layer, table, f.name, pos, f.dataType.simpleString(), f.metadata.get("comment")))
        tags.extend([(catalog, layer, table, "camada", layer), (catalog, layer, table, "dominio", "voos")])
        if layer == "gold":
            tags.append((catalog, layer, table, "contrato", "nove regras de qualidade"))
    root = lake_root.rstrip("/")
    W.refresh_table(
        spark.createDataFrame(docs, "table_catalog string, table_schema string, table_name string, column_name string, "
                              "ordinal_position bigint, data_type string, comment string"),
        f"{root}/_catalog/column_docs",
    )
    W.refresh_table(
        spark.createDataFrame(tags, "catalog_name string, schema_name string, table_name string, tag_name string, tag_value string"),
        f"{root}/_catalog/table_tags",
    )
    W.refresh_table(
        spark.createDataFrame(comments, "table_catalog string, table_schema string, table_name string, comment string"),
        f"{root}/_catalog/table_comments",
    )


def refresh_flight_layers(
    spark: SparkSession,
    flights_manifest: DataFrame,
    airports_manifest: DataFrame,
    national_manifest: DataFrame,
    foreign_manifest: DataFrame,
    codes: DataFrame,
    lake_root: str,
    clock: dt.datetime | None = None,
    catalog: str = "aerolake",
) -> DataFrame:
    """Refresh every flight layer in order and return each table's rows.

    The run's logical time defaults to the newest load time of the flight
    files, so a rerun over the same files writes identical tables.
    """
    vra_b = _publish(spark, I.ingest_flight_files(spark, flights_manifest), lake_root, "bronze.vra", FLIGHT_COMMENTS)
    run_at = F.lit(clock).cast("timestamp") if clock else vra_b.agg(F.max("_ingerido_em")).scalar()
    aer_b = _publish(spark, I.ingest_airport_registry(spark, airports_manifest), lake_root, "bronze.aerodromos", FLIGHT_COMMENTS)
    nat_b = _publish(spark, I.ingest_carrier_registry(spark, national_manifest), lake_root, "bronze.empresas_nacionais", FLIGHT_COMMENTS)
    fgn_b = _publish(spark, I.ingest_carrier_registry(spark, foreign_manifest), lake_root, "bronze.empresas_estrangeiras", FLIGHT_COMMENTS)

    vra = _publish(spark, FL.silver_flights(vra_b, run_at), lake_root, "silver.vra", FLIGHT_COMMENTS)
    empresas = _publish(spark, FL.unify_carriers(nat_b, fgn_b), lake_root, "silver.empresas", FLIGHT_COMMENTS)
    aeroportos = _publish(spark, FL.type_airports(aer_b), lake_root, "silver.aeroportos", FLIGHT_COMMENTS)
    codigos = _publish(
        spark, codes.select("dominio", "codigo", "descricao", run_at.alias("_transformado_em")), lake_root, "silver.codigos", FLIGHT_COMMENTS
    )

    registry = aeroportos.select("icao", "nome", "municipio", F.col("uf_nome").alias("uf"))
    flagged = K.flag_references(vra, registry, empresas)
    W.refresh_table(K.audit(flagged).withColumn("_medido_em", run_at), f"{lake_root.rstrip('/')}/_catalog/contract_audit")
    _publish(spark, K.quarantine(flagged, run_at), lake_root, "silver.vra_quarentena", FLIGHT_COMMENTS)

    _publish(spark, M.airport_dimension(vra, registry, run_at), lake_root, "gold.dim_aeroporto", FLIGHT_COMMENTS)
    fato = _publish(spark, M.flight_fact(vra, empresas, codigos, run_at), lake_root, "gold.fato_voos", FACT_COMMENTS)
    _publish(spark, M.wide_table(fato, registry), lake_root, "gold.obt_voos", FLIGHT_COMMENTS)
    _catalog_tables(spark, lake_root, catalog, run_at)

    counts = [(name, spark.read.parquet(table_path(lake_root, name)).count()) for name in FLIGHT_TABLES]
    return spark.createDataFrame(counts, "tabela string, linhas bigint")


def data_dictionary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every column of the flight tables that the last refresh wrote, with its
    position, type and the comment stored with it."""
    docs = spark.read.parquet(f"{lake_root.rstrip('/')}/_catalog/column_docs")
    return docs.select(
        F.concat_ws(".", "table_schema", "table_name").alias("tabela"),
        F.col("ordinal_position").cast("int").alias("ordem"),
        F.col("column_name").alias("coluna"),
        F.col("data_type").alias("tipo"),
        F.col("comment").alias("comentario"),
    )


# Columns that say when a run happened.
RUN_CLOCKS = ("_ingerido_em", "_transformado_em", "_processado_em", "_quarentenado_em")


# Tables that follow from the silver flights, which stand first.
DERIVED_FLIGHT_TABLES = ("silver.vra", "silver.vra_quarentena", "gold.dim_aeroporto", "gold.fato_voos", "gold.obt_voos")


def publish_flights(
    spark: SparkSession, vra: DataFrame, registry: DataFrame, carriers: DataFrame, codes: DataFrame, lake_root: str, run_at: Column
) -> None:
    """Write silver flights and every table that follows from them."""
    vra = _publish(spark, vra, lake_root, "silver.vra", FLIGHT_COMMENTS)
    _publish(spark, K.quarantine(K.flag_references(vra, registry, carriers), run_at), lake_root, "silver.vra_quarentena", FLIGHT_COMMENTS)
    _publish(spark, M.airport_dimension(vra, registry, run_at), lake_root, "gold.dim_aeroporto", FLIGHT_COMMENTS)
    fato = _publish(spark, M.flight_fact(vra, carriers, codes, run_at), lake_root, "gold.fato_voos", FACT_COMMENTS)
    _publish(spark, M.wide_table(fato, registry), lake_root, "gold.obt_voos", FLIGHT_COMMENTS)


def carry_reloads(
    spark: SparkSession, loads: DataFrame, registry: DataFrame, carriers: DataFrame, codes: DataFrame, lake_root: str
) -> None:
    """Merge later ``loads`` of monthly files, bronze rows, into the lake's
    silver flights and bring every table that follows from them up to date.

    The newest load of each flight wins, so loads may come together, one by
    one or again. The merged flights are written beside the lake's first, since
    a table can't be replaced while it is read; a run that stops can start anew.
    """
    stored = spark.read.parquet(table_path(lake_root, "silver.vra"))
    run_at = loads.agg(F.max("_ingerido_em")).scalar()
    # A load that comes again replaces itself; loads are few.
    again = loads.select("_arquivo_origem", "_ingerido_em").distinct()
    others = stored.join(F.broadcast(again), ["_arquivo_origem", "_ingerido_em"], "left_anti").select(*stored.columns)
    beside = f"{new_work_dir(spark, 'reloads')}/vra"
    W.refresh_table(RL.newest_loads(others.unionByName(FL.silver_flights(loads, run_at))), beside)
    publish_flights(spark, spark.read.parquet(beside), registry, carriers, codes, lake_root, run_at)


def flight_layer_changes(spark: SparkSession, before_root: str, after_root: str, names: Iterable[str] = FLIGHT_TABLES) -> DataFrame:
    """Per flight table, how its rows differ between two lakes: rows before and
    after, new and vanished ones. Repeated rows count as often as they are left
    over; NULLs are equal; the run clocks are not compared."""
    changes = []
    for name in names:
        before, after = (spark.read.parquet(table_path(root, name)).drop(*RUN_CLOCKS) for root in (before_root, after_root))
        sides = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)), allowMissingColumns=True)
        # Grouped by digests: whole rows of every table would fill the disks.
        rows = sides.select("_after", *row_digest([c for c in sides.columns if c != "_after"])).groupBy("_digest1", "_digest2").agg(
            F.count_if(F.col("_after") == 0).alias("_old"), F.count_if(F.col("_after") == 1).alias("_new")
        )
        changes.append(rows.agg(
            F.lit(name).alias("tabela"),
            F.coalesce(F.sum("_old"), F.lit(0)).alias("linhas_antes"),
            F.coalesce(F.sum("_new"), F.lit(0)).alias("linhas_depois"),
            F.coalesce(F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))), F.lit(0)).alias("novas"),
            F.coalesce(F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))), F.lit(0)).alias("sumidas"),
        ))
    return reduce(DataFrame.unionByName, changes).withColumn("mudou", (F.col("novas") > 0) | (F.col("sumidas") > 0))
