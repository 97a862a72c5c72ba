"""Quote jobs: snapshots, gates, silver quotes and candle products.

Every job reads the bronze quote table ``quote_lines`` of a tables folder: one
row per raw line with its load time, source file, run id, file year and
snapshot label.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import candles as C
from stratum.operators import quotes as QU
from stratum.operators import peers as PE
from stratum.operators.dedupe import keep_one_per_key, newest_snapshot
from stratum.sources.tables import QUOTE_LINES, read_table

DEFAULT_RUN_ID = "manual"


def bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze quote table with the name of the Parquet file each row came from."""
    df = read_table(spark, tables_dir, QUOTE_LINES)
    return df.select("*", F.col("_metadata.file_name").alias("_bronze_file"))


def year_bounds(lines: DataFrame) -> tuple[int, int] | None:
    """Smallest and greatest file year present (one aggregate row)."""
    row = lines.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def _resolve_years(lines: DataFrame, start_year: int | None, end_year: int | None) -> tuple[int, int] | None:
    if start_year is None or end_year is None:
        bounds = year_bounds(lines)
        if bounds is None:
            return None
        start_year = bounds[0] if start_year is None else start_year
        end_year = bounds[1] if end_year is None else end_year
    if start_year > end_year:
        raise ValueError(f"reversed year range: {start_year} > {end_year}")
    return int(start_year), int(end_year)


def _years_frame(spark: SparkSession, years: tuple[int, int]) -> DataFrame:
    return spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))


def latest_snapshot_rows(
    spark: SparkSession, tables_dir: str, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Rows of each year's newest ingestion snapshot (NULL year is a group).

    With a year range, only those years are kept and a year in range without
    rows is an error.
    """
    lines = read_table(spark, tables_dir, QUOTE_LINES)
    if start_year is not None or end_year is not None:
        years = _resolve_years(lines, start_year, end_year)
        lines = lines.filter(F.col("year").between(years[0], years[1]))
        present = {r["year"] for r in lines.select("year").distinct().collect()}
        missing = [y for y in range(years[0], years[1] + 1) if y not in present]
        if missing:
            raise ValueError(f"no bronze rows for years {missing}")
    return newest_snapshot(lines)


def _newest_trades(lines: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    scoped = lines.filter(F.col("year").isNotNull())
    if years is not None:
        scoped = scoped.filter(F.col("year").between(years[0], years[1]))
    return QU.trade_records(newest_snapshot(scoped))


def silver_from_lines(
    lines: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    run_id: str = DEFAULT_RUN_ID,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    years = None if start_year is None and end_year is None else _resolve_years(lines, start_year, end_year)
    trades = _newest_trades(lines, years)
    clock: Column = F.lit(loaded_at) if loaded_at is not None else lines.agg(F.max("_ingested_at")).scalar()
    bronze_file = F.col("_bronze_file") if "_bronze_file" in lines.columns else F.lit(None).cast("string")
    return QU.silver_quotes(trades, F.lit(run_id), clock, bronze_file)


def quote_silver_load(
    spark: SparkSession,
    tables_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    run_id: str = DEFAULT_RUN_ID,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Exact-decimal quotes, one per (year, ticker, date, market), from each
    year's newest bronze snapshot; a year with an unreadable record yields no
    rows. The load time defaults to the newest bronze load time."""
    return silver_from_lines(bronze_lines(spark, tables_dir), start_year, end_year, run_id, loaded_at)


def candles_from_silver(
    silver: DataFrame,
    prefixes: Iterable[str] | str | None = None,
    run_id: str = DEFAULT_RUN_ID,
    loaded_at: Column | None = None,
    check_prefixes: bool = True,
) -> DataFrame:
    chosen = C.normalize_prefixes(prefixes)
    valid = C.select_prefixes(C.valid_quotes(silver), chosen)
    if chosen and check_prefixes and valid.limit(1).count() == 0:
        raise ValueError(f"no valid quote matches the prefixes {chosen}")
    clock = loaded_at if loaded_at is not None else F.col("_ingested_at")
    return C.all_candles(C.daily_candles(valid, F.lit(run_id), clock), F.lit(run_id))


def candle_refresh(
    spark: SparkSession,
    tables_dir: str,
    prefixes: Iterable[str] | str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Daily and monthly candles of the chosen ticker prefixes from all silver
    quotes (every year that loads)."""
    return candles_from_silver(quote_silver_load(spark, tables_dir), prefixes, run_id)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = quote_silver_load(spark, tables_dir)
    return C.daily_candles(C.valid_quotes(silver), F.lit(DEFAULT_RUN_ID), F.col("_ingested_at"))


def valid_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers whose silver quotes would yield candles."""
    return C.valid_tickers(quote_silver_load(spark, tables_dir))


def candle_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily candle marked up or down."""
    return C.candle_direction(_daily(spark, tables_dir))


def daily_market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers closing up and down on each trading day."""
    return C.market_breadth(C.candle_direction(_daily(spark, tables_dir)))


def candle_monthly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month close return of each ticker's monthly candles."""
    return C.monthly_returns(C.monthly_candles(_daily(spark, tables_dir)))


def monthly_ticker_volume_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` tickers with the largest traded volume."""
    return C.top_volume_per_month(C.monthly_candles(_daily(spark, tables_dir)), k)


def odd_lot_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd-lot share of each round-lot ticker's monthly volume."""
    return C.odd_lot_share(quote_silver_load(spark, tables_dir))


def search_tickers(spark: SparkSession, tables_dir: str, text: str = "") -> DataFrame:
    """Tickers having candles, optionally filtered by a search text."""
    return C.search_tickers(_daily(spark, tables_dir), text)


def busiest_ticker(candles: DataFrame) -> str | None:
    """The ticker with the most daily candles (ties: the smallest)."""
    row = (
        candles.filter(F.col("timeframe") == C.DAILY)
        .groupBy("ticker")
        .count()
        .orderBy(F.col("count").desc(), F.col("ticker"))
        .first()
    )
    return None if row is None else row["ticker"]


def candle_range(
    spark: SparkSession,
    tables_dir: str,
    ticker: str | None = None,
    timeframe: str = C.DAILY,
    year: int | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int = C.MAX_LIMIT,
) -> DataFrame:
    """Earliest candles of one ticker and timeframe in a year or date range.
    Without a ticker, the ticker with the most daily candles is served."""
    candles = candle_refresh(spark, tables_dir)
    ticker = ticker or busiest_ticker(candles) or "NONE"
    return C.candle_range(candles, ticker, timeframe, year, start, end, limit)


def candles_before(
    spark: SparkSession,
    tables_dir: str,
    ticker: str | None = None,
    before: dt.date | None = None,
    timeframe: str = C.DAILY,
    limit: int = 100,
) -> DataFrame:
    """Latest candles strictly before a date, ascending, for paging back.
    Defaults: the busiest ticker, before 2025-07-01, 100 rows."""
    candles = candle_refresh(spark, tables_dir)
    ticker = ticker or busiest_ticker(candles) or "NONE"
    return C.candles_before(candles, ticker, before or dt.date(2025, 7, 1), timeframe, limit)


def quote_bronze_gate(
    spark: SparkSession, tables_dir: str, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Per year of the range: trade count and violation counts of the year's
    newest snapshot, and whether the year passes."""
    lines = read_table(spark, tables_dir, QUOTE_LINES)
    years = _resolve_years(lines, start_year, end_year)
    if years is None:
        return spark.createDataFrame([], "year int, trades bigint, bad_key bigint, unpriced_odd_lot bigint, "
                                     "bad_price bigint, bad_range bigint, passed boolean")
    return QU.bronze_gate_counts(_newest_trades(lines, years), _years_frame(spark, years)).orderBy("year")


RAW_VIOLATIONS = ("blank", "bad_width", "bad_type")


def raw_line_violation(content: Column) -> Column:
    """First failing raw-file test of a line, after removing one trailing CR:
    empty, width other than 245 bytes, unknown record type.

    Only byte-level string operations are used (no regular expression, which
    would decode the line), so for lines read by the text source the width is
    exact even when the bytes are not valid UTF-8.
    """
    has_cr = content.endswith("\r")
    width = F.octet_length(content) - F.when(has_cr, 1).otherwise(0)
    return (
        F.when((content == "") | (content == "\r"), F.lit("blank"))
        .when(width != QU.RECORD_WIDTH_BYTES, F.lit("bad_width"))
        .when(~F.substring(content, 1, 2).isin(*QU.RECORD_TYPES), F.lit("bad_type"))
    )


def raw_gate(lines: DataFrame, spark: SparkSession, years: tuple[int, int]) -> DataFrame:
    """One row per raw file in range with a failing line (its first one), and
    one ``missing_input`` row per year in range without any file."""
    scoped = lines.filter(F.col("year").between(years[0], years[1]))
    failing = (
        scoped.select("year", "_source_file", "_ingested_date", "line_no", raw_line_violation(F.col("content")).alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("year", "_source_file", "_ingested_date")
        .agg(F.min(F.struct("line_no", "v")).alias("first"))
        .select(
            "year",
            F.col("_source_file").alias("source_file"),
            F.col("_ingested_date").alias("ingested_date"),
            F.col("first.line_no").alias("line_no"),
            F.col("first.v").alias("violation"),
        )
    )
    present = scoped.select("year").distinct()
    missing = _years_frame(spark, years).join(present, "year", "left_anti").select(
        "year",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("string").alias("ingested_date"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit("missing_input").alias("violation"),
    )
    return failing.unionByName(missing).select(F.col("year").cast("int"), "source_file", "ingested_date", "line_no", "violation")


def quote_raw_gate(
    spark: SparkSession, tables_dir: str, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Raw-file checks before loading: blank lines, wrong byte width, unknown
    record types (first failing line of every file), and missing years."""
    lines = read_table(spark, tables_dir, QUOTE_LINES)
    years = _resolve_years(lines, start_year, end_year)
    return raw_gate(lines, spark, years)


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history of the bronze layer: one row per (load time, run id)."""
    lines = read_table(spark, tables_dir, QUOTE_LINES)
    loads = lines.groupBy("_ingested_at", "_dag_run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_source_file").alias("files"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    # One row per load (one per scheduled run), numbered in load order; the
    # global window sees only these few aggregate rows.
    w = Window.orderBy("_ingested_at", "_dag_run_id")
    return loads.select(
        (F.row_number().over(w) - 1).cast("bigint").alias("version"),
        F.col("_ingested_at").alias("loaded_at"),
        F.col("_dag_run_id").alias("dag_run_id"),
        F.lit("WRITE").alias("operation"),
        F.col("rows").cast("bigint"),
        F.col("files").cast("bigint"),
        F.col("years").cast("array<int>"),
    )


def compare_snapshots(
    spark: SparkSession, tables_dir: str, year: int | None = None, a: str | None = None, b: str | None = None
) -> DataFrame:
    """Two snapshots of one year side by side: rows, distinct lines, first
    load time and lines found only in that snapshot. Defaults: the first year
    holding two snapshots, its two newest labels."""
    lines = read_table(spark, tables_dir, QUOTE_LINES)
    if year is None or a is None or b is None:
        labels = (
            lines.filter(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.array_sort(F.collect_set("_ingested_date")).alias("labels"))
            .filter(F.size("labels") >= 2)
            .orderBy("year")
            .first()
        )
        if labels is None:
            raise ValueError("no year holds two snapshots")
        year = labels["year"] if year is None else year
        a = labels["labels"][-2] if a is None else a
        b = labels["labels"][-1] if b is None else b
    scoped = lines.filter((F.col("year") == year) & F.col("_ingested_date").isin(a, b))
    per_label = scoped.groupBy("_ingested_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("content").alias("distinct_lines"),
        F.min("_ingested_at").alias("first_loaded"),
    )
    # A distinct line is "only here" when no other label of the pair holds it.
    per_line = scoped.groupBy("content").agg(F.collect_set("_ingested_date").alias("labels"))
    only = (
        per_line.filter(F.size("labels") == 1)
        .select(F.col("labels")[0].alias("_ingested_date"))
        .groupBy("_ingested_date")
        .agg(F.count(F.lit(1)).alias("only_here"))
    )
    wanted = spark.createDataFrame([(a,), (b,)], "_ingested_date string").distinct()
    return wanted.join(per_label, "_ingested_date", "left").join(only, "_ingested_date", "left").select(
        F.col("_ingested_date").alias("ingested_date"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        "first_loaded",
        F.coalesce("only_here", F.lit(0)).cast("bigint").alias("only_here"),
    )


def snapshot_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote keys a year's newest snapshot added, removed or corrected
    against the snapshot before it."""
    lines = read_table(spark, tables_dir, QUOTE_LINES).filter(F.col("year").isNotNull())
    labels = lines.select("year", "_ingested_date").distinct()
    w = Window.partitionBy("year").orderBy(F.col("_ingested_date").desc())
    # One row per (year, label): a small set; rank the two newest per year.
    ranked = labels.select("year", "_ingested_date", F.row_number().over(w).alias("_rank")).filter("_rank <= 2")
    has_two = ranked.groupBy("year").agg(F.max("_rank").alias("_n")).filter("_n = 2").select("year")
    ranked = ranked.join(has_two, "year", "left_semi")
    trades = QU.trade_records(lines).join(F.broadcast(ranked), ["year", "_ingested_date"])
    typed = trades.select(
        "year",
        "_rank",
        "_source_file",
        "content",
        F.when(F.substring("content", 3, 8).rlike("^[0-9]{8}$"), F.try_to_date(F.substring("content", 3, 8), "yyyyMMdd")).alias("data_pregao"),
        F.trim(F.substring("content", 13, 12)).alias("ticker"),
        F.substring("content", 25, 3).alias("tipo_mercado"),
        F.when(F.substring("content", 109, 13).rlike("^[0-9]{13}$"),
               (F.substring("content", 109, 13).try_cast("decimal(20,0)") * F.lit(QU.CENT)).cast(QU.PRICE_TYPE)).alias("close"),
    )
    kept = keep_one_per_key(
        typed.select("year", "_rank", "ticker", "data_pregao", "tipo_mercado", "_source_file", "content", "close"),
        keys=["year", "_rank", "ticker", "data_pregao", "tipo_mercado"],
        order=[F.col("_source_file"), F.col("content")],
        largest=True,
    )
    keys = ["year", "ticker", "data_pregao", "tipo_mercado"]
    new = kept.filter("_rank = 1").select(*keys, F.col("close").alias("new_close"), F.lit(True).alias("_in_new")).alias("n")
    old = kept.filter("_rank = 2").select(*keys, F.col("close").alias("old_close"), F.lit(True).alias("_in_old")).alias("o")
    both = old.join(new, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys], "full_outer").select(
        *[F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in keys],
        "old_close",
        "new_close",
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~F.col("old_close").eqNullSafe(F.col("new_close")), "corrected")
        .alias("change"),
    )
    return both.filter(F.col("change").isNotNull()).select(
        F.col("year").cast("int"), "ticker", "data_pregao", "tipo_mercado", "old_close", "new_close", "change"
    )


def expected_yearly_path(year: Column) -> Column:
    return F.concat(F.lit("ano="), year.cast("string"), F.lit("/COTAHIST_A"), year.cast("string"), F.lit(".TXT"))


def missing_yearly_files(
    spark: SparkSession, tables_dir: str, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Years of the range whose yearly file ``ano=Y/COTAHIST_AY.TXT`` has not
    landed. Defaults: 2020 to 2025."""
    start_year = 2020 if start_year is None else start_year
    end_year = 2025 if end_year is None else end_year
    if start_year > end_year:
        raise ValueError(f"reversed year range: {start_year} > {end_year}")
    files = read_table(spark, tables_dir, QUOTE_LINES).select("_source_file").distinct()
    # Equi-join on the year named in the path, then check the exact suffix.
    named = files.select(
        "_source_file",
        F.regexp_extract("_source_file", r"ano=([0-9]{1,9})/COTAHIST_A[0-9]+\.TXT$", 1).try_cast("int").alias("year"),
    )
    years = _years_frame(spark, (start_year, end_year)).withColumn("expected_path", expected_yearly_path(F.col("year")))
    landed = years.join(named, "year").filter(F.col("_source_file").endswith(F.col("expected_path"))).select("year")
    return years.join(landed, "year", "left_anti").orderBy("year")


def ticker_trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days each ticker missed between its first and last candle."""
    return C.trading_gaps(_daily(spark, tables_dir))


def quote_volume_spikes(spark: SparkSession, tables_dir: str, window: int = 20, multiple: int = 5) -> DataFrame:
    """Daily candles with far more volume than the ticker's candles before, a
    sign of data errors and of events."""
    return C.volume_spikes(_daily(spark, tables_dir), window, multiple)


def ticker_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, beta and deepest fall of every ticker."""
    return C.risk_profile(_daily(spark, tables_dir))


def ticker_peers(spark: SparkSession, tables_dir: str, k: int = 5, min_days: int = 60) -> DataFrame:
    """For each ticker the others whose daily returns move most like its own."""
    return PE.ticker_peers(_daily(spark, tables_dir), k, min_days)
