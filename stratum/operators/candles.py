"""OHLCV candles from silver quotes, and the reads a chart makes of them.

Daily candles (``1d``) are valid silver quotes renamed; monthly candles
(``1m``, one calendar month) aggregate them per ticker and month.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.numeric import rounded_ratio
from stratum.operators.quotes import ODD_LOT, ROUND_LOT, Q

DAILY = "1d"
MONTHLY = "1m"
INTRADAY = "5min"
TIMEFRAMES = (DAILY, MONTHLY, INTRADAY)
VOLUME_TYPE = "decimal(38,2)"
TICKER_PATTERN = r"^[A-Z0-9]{1,12}$"
MAX_LIMIT = 5000
MIN_YEAR, MAX_YEAR = 1986, 2100

CANDLE_COLUMNS = [
    "ticker",
    "timeframe",
    "time",
    "tipo_mercado",
    "open",
    "high",
    "low",
    "close",
    "volume_total",
    "_ingested_at",
    "_dag_run_id",
]


def is_valid_quote() -> Column:
    """Whether a quote can form a candle: a non-blank ticker, a date, the
    round-lot market, positive open and low, low at most open and close, high
    at least open and close."""
    o, h, lo, c = F.col(Q.open), F.col(Q.high), F.col(Q.low), F.col(Q.close)
    return (
        F.col(Q.ticker).isNotNull()
        & (F.trim(Q.ticker) != "")
        & F.col(Q.date).isNotNull()
        & (F.trim(Q.market) == ROUND_LOT)
        & (o > 0)
        & (lo > 0)
        & (lo <= o)
        & (lo <= c)
        & (h >= o)
        & (h >= c)
    )


def valid_quotes(silver: DataFrame) -> DataFrame:
    """Quotes that can form a candle."""
    return silver.filter(is_valid_quote())


def normalize_prefixes(prefixes: Iterable[str] | str | None) -> list[str]:
    """Trimmed, deduplicated prefixes in first-seen order; none means all.

    A comma-separated string drops blank items; a blank item in a list is an
    error.
    """
    if prefixes is None:
        return []
    if isinstance(prefixes, str):
        items = [p.strip() for p in prefixes.split(",") if p.strip()]
    else:
        items = []
        for p in prefixes:
            if p is None or not str(p).strip():
                raise ValueError("a ticker prefix is blank")
            items.append(str(p).strip())
    seen: list[str] = []
    for p in items:
        if p not in seen:
            seen.append(p)
    return seen


def select_prefixes(quotes: DataFrame, prefixes: list[str], ticker: str = Q.ticker) -> DataFrame:
    """Rows whose (trimmed) ticker starts with any prefix, case-sensitive."""
    if not prefixes:
        return quotes
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.trim(F.col(ticker)).startswith(p)
    return quotes.filter(cond)


def valid_tickers(silver: DataFrame) -> DataFrame:
    """Distinct trimmed tickers of quotes that pass the candle rule, ascending."""
    return valid_quotes(silver).select(F.trim(Q.ticker).alias("ticker")).distinct().orderBy("ticker")


def daily_candles(valid: DataFrame, run_id: Column, loaded_at: Column, carry: Sequence[str] = ()) -> DataFrame:
    """One candle per valid quote; ``carry`` names extra columns to keep."""
    return valid.select(
        *carry,
        F.trim(Q.ticker).alias("ticker"),
        F.lit(DAILY).alias("timeframe"),
        F.col(Q.date).alias("time"),
        F.col(Q.market).alias("tipo_mercado"),
        F.col(Q.open).alias("open"),
        F.col(Q.high).alias("high"),
        F.col(Q.low).alias("low"),
        F.col(Q.close).alias("close"),
        F.col(Q.volume).cast(VOLUME_TYPE).alias("volume_total"),
        loaded_at.cast("timestamp").alias("_ingested_at"),
        run_id.cast("string").alias("_dag_run_id"),
    )


def monthly_candles(daily: DataFrame, run_id: Column | None = None) -> DataFrame:
    """Per ticker and calendar month: first open, highest high, lowest low,
    last close and summed volume; ``time`` is the month's first day. Candles
    exist for the round-lot market only, so the market is a constant. Every
    aggregate combines partially before the shuffle, in a hash table."""
    return (
        daily.groupBy("ticker", F.trunc("time", "month").alias("time"))
        .agg(
            F.min_by("open", "time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "time").alias("close"),
            F.sum("volume_total").cast(VOLUME_TYPE).alias("volume_total"),
            F.max("_ingested_at").alias("_ingested_at"),
        )
        .withColumns({
            "timeframe": F.lit(MONTHLY),
            "tipo_mercado": F.lit(ROUND_LOT),
            "_dag_run_id": (F.lit(None) if run_id is None else run_id).cast("string"),
        })
        .select(*CANDLE_COLUMNS)
    )


def all_candles(daily: DataFrame, run_id: Column | None = None) -> DataFrame:
    """Daily and monthly candles stacked. Both sides need the same quotes, so
    the shuffle behind ``daily`` runs once and is read twice. A filter on the
    ticker or timeframe reaches the quotes below it."""
    return daily.select(*CANDLE_COLUMNS).unionByName(monthly_candles(daily, run_id))


def candle_direction(daily: DataFrame) -> DataFrame:
    """``up`` when close >= open, else ``down``."""
    return daily.select(
        "ticker",
        "time",
        "open",
        "close",
        F.when(F.col("close") >= F.col("open"), "up").otherwise("down").alias("direction"),
    )


def market_breadth(directions: DataFrame) -> DataFrame:
    """Per trading day: candles closing up, down, and their total."""
    return (
        directions.groupBy("time")
        .agg(
            F.count_if(F.col("direction") == "up").alias("subiram"),
            F.count_if(F.col("direction") == "down").alias("cairam"),
        )
        .withColumn("total", F.col("subiram") + F.col("cairam"))
        .orderBy("time")
    )


def monthly_returns(monthly: DataFrame) -> DataFrame:
    """Month-over-month close return per ticker, rounded to 4 places.

    The window is per ticker; one ticker holds at most twelve rows a year, so
    no window partition can grow with the data volume.
    """
    w = Window.partitionBy("ticker").orderBy("time")
    prev = F.lag("close").over(w)
    with_prev = monthly.select("ticker", "time", "close", prev.alias("prev_close"))
    # Unscaled cents keep the ratio exact.
    num = (F.col("close") - F.col("prev_close")) * 100
    den = F.col("prev_close") * 100
    return with_prev.withColumn("return_pct", rounded_ratio(num, den, scale=4, factor=100))


def top_volume_per_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` candles with the largest volume (ticker breaks ties).

    The window partition is one month of monthly candles: one row per ticker,
    bounded by the number of listed tickers; Spark also pushes the rank limit
    below the shuffle.
    """
    w = Window.partitionBy("time").orderBy(F.col("volume_total").desc(), F.col("ticker"))
    return (
        monthly.select("time", "ticker", "volume_total", F.row_number().over(w).alias("_rank"))
        .filter(F.col("_rank") <= k)
        .drop("_rank")
    )


def odd_lot_share(silver: DataFrame) -> DataFrame:
    """Per round-lot ticker and month: round-lot volume, the odd-lot volume of
    the ticker's ``F`` series, and the odd-lot share in percent (4 places)."""
    lot = F.col(Q.market) == ROUND_LOT
    odd = (F.col(Q.market) == ODD_LOT) & F.col(Q.ticker).endswith("F")
    round_lot_ticker = F.when(lot, F.col(Q.ticker)).otherwise(F.expr(f"substring({Q.ticker}, 1, length({Q.ticker}) - 1)"))
    none = F.lit(0).cast(VOLUME_TYPE)
    joined = (
        silver.filter(lot | odd)
        .groupBy(round_lot_ticker.alias("ticker"), F.trunc(Q.date, "month").alias("mes"))
        .agg(
            F.count_if(lot).alias("_lots"),
            F.sum(F.when(lot, F.col(Q.volume))).cast(VOLUME_TYPE).alias("volume_lote"),
            F.coalesce(F.sum(F.when(odd, F.col(Q.volume))).cast(VOLUME_TYPE), none).alias("volume_fracionario"),
        )
        .filter("_lots > 0")
    )
    total = F.col("volume_lote") + F.col("volume_fracionario")
    return joined.select(
        "ticker",
        "mes",
        "volume_lote",
        "volume_fracionario",
        rounded_ratio(F.col("volume_fracionario") * 100, total * 100, scale=4, factor=100).alias("pct_fracionario"),
    )


def search_tickers(candles: DataFrame, text: str | None = "") -> DataFrame:
    """Distinct well-formed tickers containing the upper-cased, trimmed text."""
    needle = (text or "").strip().upper()
    out = candles.select("ticker").distinct().filter(F.col("ticker").rlike(TICKER_PATTERN))
    if needle:
        out = out.filter(F.col("ticker").contains(needle))
    return out.orderBy("ticker")


def _check_ticker(ticker: str) -> None:
    if ticker is None or not re.fullmatch(TICKER_PATTERN, ticker):
        raise ValueError(f"malformed ticker: {ticker!r}")


def _check_timeframe(timeframe: str) -> str:
    tf = (timeframe or "").strip().lower()
    if tf not in TIMEFRAMES:
        raise ValueError(f"timeframe must be one of {TIMEFRAMES}, got {timeframe!r}")
    return tf


def _check_limit(limit: int) -> None:
    if not (1 <= int(limit) <= MAX_LIMIT):
        raise ValueError(f"limit must be within 1..{MAX_LIMIT}")


SERVED_COLUMNS = ["time", "timeframe", "tipo_mercado", "open", "high", "low", "close", "volume_total"]


def _served(df: DataFrame) -> DataFrame:
    return df.select(
        "time",
        "timeframe",
        "tipo_mercado",
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close", "volume_total")],
    )


def candle_range(
    candles: DataFrame,
    ticker: str,
    timeframe: str = DAILY,
    year: int | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int = MAX_LIMIT,
) -> DataFrame:
    """The ``limit`` earliest candles of one ticker and timeframe inside a year
    or inclusive date bounds (never both), ascending; values as doubles."""
    _check_ticker(ticker)
    tf = _check_timeframe(timeframe)
    _check_limit(limit)
    if year is not None and (start is not None or end is not None):
        raise ValueError("give either a year or date bounds, not both")
    if year is not None and not (MIN_YEAR <= int(year) <= MAX_YEAR):
        raise ValueError(f"year must be within {MIN_YEAR}..{MAX_YEAR}")
    if start is not None and end is not None and start > end:
        raise ValueError("start date is after end date")
    rows = candles.filter((F.col("ticker") == ticker) & (F.col("timeframe") == tf))
    if year is not None:
        rows = rows.filter(
            (F.col("time") >= F.lit(dt.date(int(year), 1, 1))) & (F.col("time") <= F.lit(dt.date(int(year), 12, 31)))
        )
    if start is not None:
        rows = rows.filter(F.col("time") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("time") <= F.lit(end))
    return _served(rows.orderBy("time").limit(int(limit)))


def candles_before(
    candles: DataFrame,
    ticker: str,
    before: dt.date,
    timeframe: str = DAILY,
    limit: int = MAX_LIMIT,
    year: int | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """The ``limit`` latest candles strictly before a date, in ascending time."""
    _check_ticker(ticker)
    tf = _check_timeframe(timeframe)
    _check_limit(limit)
    if year is not None or start is not None or end is not None:
        raise ValueError("'before' cannot be combined with a year or date bounds")
    if before is None:
        raise ValueError("'before' is required")
    rows = candles.filter((F.col("ticker") == ticker) & (F.col("timeframe") == tf) & (F.col("time") < F.lit(before)))
    latest = rows.orderBy(F.col("time").desc()).limit(int(limit))
    return _served(latest).orderBy("time")


def merge_candle_batches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two pages of daily candles by date, the newer page winning.

    Adds ``from_new`` and ``added_before_start``: merged rows dated before the
    old page's earliest date (0 when the old page is empty). Both counts are
    scalar subqueries, so no row is ever gathered into a single task.
    """
    cols = ["time", "open", "high", "low", "close", "volume_total"]
    o = old.select(*cols).alias("o")
    n = new.select(*cols, F.lit(True).alias("_in_new")).alias("n")
    from_new = F.coalesce(F.col("n._in_new"), F.lit(False))
    merged = o.join(n, "time", "full_outer").select(
        "time",
        *[F.when(from_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols[1:]],
        from_new.alias("from_new"),
    )
    old_start = old.agg(F.min("time")).scalar()
    added = merged.filter(F.col("time") < old_start).agg(F.count(F.lit(1))).scalar()
    return merged.withColumn("added_before_start", F.coalesce(added, F.lit(0)).cast("bigint")).orderBy("time")


def trading_gaps(daily: DataFrame) -> DataFrame:
    """Per ticker: first and last daily candle, days with a candle, market
    trading days in that span (days on which any ticker has a candle) and the
    trading days it missed.

    Trading days get an ordinal once (one row per calendar day, a bounded
    set), so the days in a ticker's span are a difference of two ordinals:
    equi-joins only, no range join against the calendar.
    """
    days = daily.select("time").distinct()
    ordinal = days.select("time", F.row_number().over(Window.orderBy("time")).alias("_n"))
    spans = daily.groupBy("ticker").agg(
        F.min("time").alias("primeiro_dia"), F.max("time").alias("ultimo_dia"), F.count_distinct("time").alias("dias_com_candle")
    )
    first = ordinal.select(F.col("time").alias("primeiro_dia"), F.col("_n").alias("_a"))
    last = ordinal.select(F.col("time").alias("ultimo_dia"), F.col("_n").alias("_b"))
    j = spans.join(F.broadcast(first), "primeiro_dia").join(F.broadcast(last), "ultimo_dia")
    return j.select(
        "ticker",
        "primeiro_dia",
        "ultimo_dia",
        F.col("dias_com_candle").cast("bigint"),
        (F.col("_b") - F.col("_a") + 1).cast("bigint").alias("dias_de_pregao"),
        (F.col("_b") - F.col("_a") + 1 - F.col("dias_com_candle")).cast("bigint").alias("dias_sem_candle"),
    )


def volume_spikes(daily: DataFrame, window: int = 20, multiple: int = 5) -> DataFrame:
    """Daily candles whose volume exceeds ``multiple`` times the mean volume of
    the ticker's ``window`` candles before it. Candles with fewer before them
    are not judged. Sums are compared, so no rounding decides."""
    before = Window.partitionBy("ticker").orderBy("time").rowsBetween(-window, -1)
    judged = daily.select(
        "ticker", "time", "close", "volume_total",
        F.sum("volume_total").over(before).alias("_sum"), F.count("volume_total").over(before).alias("_n"),
    ).filter((F.col("_n") == window) & (F.col("volume_total") * window > F.col("_sum") * multiple))
    baseline = F.col("_sum").cast("double") / window
    return judged.select(
        "ticker", "time", "close", "volume_total",
        baseline.alias("baseline_volume"),
        F.when(F.col("_sum") != 0, F.col("volume_total").cast("double") / baseline).alias("ratio"),
    )


def risk_profile(daily: DataFrame) -> DataFrame:
    """Per ticker: volatility of its daily returns, their sensitivity to the
    market's mean return of the day (beta), and its deepest fall from a peak.

    The windows are per ticker, whose candles the calendar bounds; the market
    is one row per trading day.
    """
    by_time = Window.partitionBy("ticker").orderBy("time")
    close = F.col("close").cast("double")
    moves = daily.select(
        "ticker", "time",
        (close / F.lag(close).over(by_time) - 1).alias("_return"),
        (1 - close / F.max(close).over(by_time)).alias("_fall"),
    )
    market = moves.groupBy("time").agg(F.avg("_return").alias("_market"))
    # A first candle has no return and takes no part in the market's variance.
    own_days = F.when(F.col("_return").isNotNull(), F.col("_market"))
    spread = F.var_samp(own_days)
    return moves.join(market, "time").groupBy("ticker").agg(
        F.count("*").alias("candles"),
        F.stddev_samp("_return").alias("volatility"),
        F.when(spread > 0, F.try_divide(F.covar_samp("_return", own_days), spread)).alias("beta"),
        F.max("_fall").alias("max_drawdown"),
    )
