"""Questions answered from the lake's stored quote layers, without building
anything: a ticker's chart, and the trade gate over bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import candles as C
from stratum.operators import quotes as QU
from stratum.operators.dedupe import newest_snapshot
from stratum.plans.ingest import read_quote_bronze
from stratum.plans.pipelines import quote_layer_paths

CANDLE_SCHEMA = (
    "ticker string, timeframe string, time date, tipo_mercado string, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
    "close decimal(18,2), volume_total decimal(38,2), _ingested_at timestamp, _dag_run_id string"
)
USUAL_TICKER = "VALE3"


def stored_candles(spark: SparkSession, lake_root: str) -> DataFrame:
    """The candles as last written; a filter on ``ticker`` reads only that
    ticker's partition."""
    return spark.read.schema(CANDLE_SCHEMA).parquet(quote_layer_paths(lake_root)["gold"])


def _default_ticker(candles: DataFrame) -> str:
    """``USUAL_TICKER`` if it has candles, else the smallest ticker that has."""
    if not candles.filter(F.col("ticker") == USUAL_TICKER).isEmpty():
        return USUAL_TICKER
    # Only the names of the partitions are read.
    return candles.filter(F.col("ticker").rlike(C.TICKER_PATTERN)).agg(F.min("ticker")).first()[0] or USUAL_TICKER


def candle_chart(
    spark: SparkSession, lake_root: str, ticker: str | None = None, timeframe: str = C.DAILY, year: int | None = None,
    start: dt.date | None = None, end: dt.date | None = None, before: dt.date | None = None, limit: int = C.MAX_LIMIT,
) -> DataFrame:
    """Stored candles of one ticker, ascending: the earliest within a year or
    dates, or with ``before`` the latest ahead of that date. What later quotes
    changed shows only after the candles are refreshed."""
    candles = stored_candles(spark, lake_root)
    ticker = ticker or _default_ticker(candles)
    if before is None:
        rows = C.candle_range(candles, ticker, timeframe, year, start, end, limit)
    else:
        rows = C.candles_before(candles, ticker, before, timeframe, limit, year, start, end)
    return rows.select(F.lit(ticker).alias("ticker"), "timeframe", "time", "open", "high", "low", "close", "volume_total").orderBy("time")


def bronze_gate(spark: SparkSession, lake_root: str, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Trades and violations of each year's newest bronze snapshot, and whether
    the year passes. By default every year that bronze holds is judged; a year
    of the range that it lacks is an error that names all of them."""
    bronze = read_quote_bronze(spark, quote_layer_paths(lake_root)["bronze"]).filter("year is not null")
    held = sorted(r.year for r in bronze.select("year").distinct().collect())
    first = start_year if start_year is not None else held[0] if held else 0
    last = end_year if end_year is not None else held[-1] if held else -1
    if first > last and (held or start_year is not None or end_year is not None):
        raise ValueError(f"start year {first} is after end year {last}")
    explicit = start_year is not None or end_year is not None
    years = list(range(first, last + 1)) if explicit else held
    if missing := [y for y in years if y not in held]:
        raise ValueError(f"bronze holds no quotes of {', '.join(map(str, missing))}")
    trades = QU.trade_records(newest_snapshot(bronze.filter(F.col("year").isin(years))))
    return QU.bronze_gate_counts(trades, spark.createDataFrame([(y,) for y in years], "year int")).orderBy("year")
