"""Fixed-width exchange quote records: parsing, gates and the silver layer.

A trade record (type ``01``) is a 245-character line. Fields, 1-based:
trade date 3-10 (yyyyMMdd), ticker 13-24 (space padded), market 25-27,
open 57, high 70, low 83, close 109 (13 digits of integer cents each) and
volume 171 (18 digits of integer cents). Header (``00``) and trailer (``99``)
lines frame each file.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.text import digits, field
from stratum.operators.dedupe import newest_snapshot

# Record layout: (start, length), 1-based, in characters.
TRADE_DATE = (3, 8)
TICKER = (13, 12)
MARKET = (25, 3)
OPEN = (57, 13)
HIGH = (70, 13)
LOW = (83, 13)
CLOSE = (109, 13)
VOLUME = (171, 18)

RECORD_WIDTH_BYTES = 245
RECORD_TYPES = ("00", "01", "99")
TRADE_TYPE = "01"
ROUND_LOT = "010"
ODD_LOT = "020"

PRICE_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")


def trade_records(lines: DataFrame, content: str = "content") -> DataFrame:
    """Trade lines only (record type ``01``); pushed to the scan as a prefix filter."""
    return lines.filter(F.col(content).startswith(TRADE_TYPE))


def _cents(content: Column, pos: tuple[int, int], strict_digits: bool) -> Column:
    raw = field(content, *pos)
    amount = (raw.try_cast("decimal(20,0)") * F.lit(CENT)).cast(PRICE_TYPE)
    if strict_digits:
        return F.when(digits(raw, pos[1]), amount)
    text = F.trim(raw)
    return F.when(digits(text), (text.try_cast("decimal(20,0)") * F.lit(CENT)).cast(PRICE_TYPE))


def _trade_date(content: Column) -> Column:
    raw = field(content, *TRADE_DATE)
    return F.when(digits(raw, 8), F.try_to_date(raw, "yyyyMMdd"))


@dataclass(frozen=True)
class QuoteColumns:
    """Names of the typed quote columns."""

    date: str = "data_pregao"
    ticker: str = "ticker"
    market: str = "tipo_mercado"
    open: str = "preco_abertura"
    high: str = "preco_maximo"
    low: str = "preco_minimo"
    close: str = "preco_fechamento"
    volume: str = "volume_total"


Q = QuoteColumns()


def _amounts(content: Column) -> list[Column]:
    """The four prices and the volume of a trade record."""
    return [
        _cents(content, place, True).alias(name)
        for name, place in ((Q.open, OPEN), (Q.high, HIGH), (Q.low, LOW), (Q.close, CLOSE), (Q.volume, VOLUME))
    ]


def parse_trades(df: DataFrame, content: str = "content") -> DataFrame:
    """Strict typing of trade records.

    Adds the typed columns and ``_parsed``: false when the date or any of the
    five amounts cannot be read (blank, short line, non-digits, impossible
    date). Amounts are integer cents times 0.01 in exact decimals.
    """
    c = F.col(content)
    typed = df.select(
        "*",
        _trade_date(c).alias(Q.date),
        F.trim(field(c, *TICKER)).alias(Q.ticker),
        field(c, *MARKET).alias(Q.market),
        *_amounts(c),
    )
    readable = F.col(Q.date).isNotNull()
    for name in (Q.open, Q.high, Q.low, Q.close, Q.volume):
        readable = readable & F.col(name).isNotNull()
    return typed.withColumn("_parsed", readable)


def parse_trades_lenient(df: DataFrame, content: str = "content") -> DataFrame:
    """Lenient typing for the bronze gate: anything blank or unreadable is
    NULL, an empty ticker is NULL; volume is not read."""
    c = F.col(content)
    ticker = F.trim(field(c, *TICKER))
    return df.select(
        "*",
        _trade_date(c).alias(Q.date),
        F.when(ticker != "", ticker).alias(Q.ticker),
        field(c, *MARKET).alias(Q.market),
        _cents(c, OPEN, False).alias(Q.open),
        _cents(c, HIGH, False).alias(Q.high),
        _cents(c, LOW, False).alias(Q.low),
        _cents(c, CLOSE, False).alias(Q.close),
    )


def entity_key(ticker: Column, date: Column, market: Column) -> Column:
    """``TICKER|yyyy-MM-dd|MARKET``; NULL when any part is NULL."""
    return F.concat(ticker, F.lit("|"), F.date_format(date, "yyyy-MM-dd"), F.lit("|"), market)


SILVER_COLUMNS = [
    "year",
    Q.date,
    Q.ticker,
    Q.market,
    Q.open,
    Q.high,
    Q.low,
    Q.close,
    Q.volume,
    "entity_id",
    "_ingested_at",
    "_bronze_ingested_at",
    "_raw_source_file",
    "_bronze_source_file",
    "_dag_run_id",
]


def silver_quotes(
    snapshot_trades: DataFrame,
    run_id: Column,
    loaded_at: Column,
    bronze_file: Column,
) -> DataFrame:
    """Typed, deduplicated quotes from the trade records of each year's newest
    bronze snapshot.

    A year with any unreadable record yields no rows. One row is kept per
    (year, ticker, date, market): the greatest bronze load time, then source
    file, then line content.
    """
    parsed = parse_trades(snapshot_trades.withColumn("_bronze_source_file", bronze_file))
    # Years holding an unreadable record: the filter keeps only failing
    # records and the distinct collapses them per year on the map side, so
    # this second pass over the snapshot shuffles a few rows at most.
    bad = parsed.filter(~F.col("_parsed")).select("year").distinct()
    good = parsed.join(F.broadcast(bad), parsed["year"].eqNullSafe(bad["year"]), "left_anti")
    # Only the line itself crosses the shuffle; its amounts are read afterwards.
    kept = (
        good.groupBy("year", Q.ticker, Q.date, Q.market)
        .agg(F.max(F.struct("_ingested_at", "_source_file", "content", "_bronze_source_file")).alias("_line"))
        .select("year", Q.ticker, Q.date, Q.market, "_line.*")
    )
    kept = kept.select("*", *_amounts(F.col("content")))
    return kept.select(
        "year",
        Q.date,
        Q.ticker,
        Q.market,
        Q.open,
        Q.high,
        Q.low,
        Q.close,
        Q.volume,
        entity_key(F.col(Q.ticker), F.col(Q.date), F.col(Q.market)).alias("entity_id"),
        loaded_at.cast("timestamp").alias("_ingested_at"),
        F.col("_ingested_at").alias("_bronze_ingested_at"),
        F.col("_source_file").alias("_raw_source_file"),
        "_bronze_source_file",
        run_id.cast("string").alias("_dag_run_id"),
    )


def deciding_lines(lines: DataFrame) -> DataFrame:
    """The lines of each year's newest snapshot that decide its silver quotes.

    ``silver_quotes`` gives the same rows for them as for all ``lines``, also
    after further lines have joined them. Per quote the winning readable and
    the winning unreadable record stay, and one line for all headers and
    trailers, so that the snapshot's label is kept.
    """
    newest = newest_snapshot(lines)
    trade = F.col("content").startswith(TRADE_TYPE)
    names = (Q.ticker, Q.date, Q.market, "_parsed")
    keys = [F.when(trade, F.col(name)).alias(f"_{name}") for name in names]
    columns = ["_ingested_at", "_source_file", "content", *[c for c in lines.columns if c not in ("year", "_ingested_at", "_source_file", "content")]]
    kept = parse_trades(newest).groupBy("year", *keys).agg(F.max(F.struct(*columns)).alias("_line"))
    return kept.select("year", "_line.*").select(*lines.columns)


def gate_violations() -> dict[str, Column]:
    """The bronze gate's tests of a leniently typed trade, by name. An odd lot
    without any price is counted but fails nothing."""
    prices = [F.col(Q.open), F.col(Q.high), F.col(Q.low), F.col(Q.close)]
    odd_unpriced = (F.col(Q.market) == ODD_LOT) & F.coalesce(
        (prices[0] == 0) & (prices[1] == 0) & (prices[2] == 0) & (prices[3] == 0), F.lit(False)
    )
    bad_price = F.lit(False)
    for p in prices:
        bad_price = bad_price | p.isNull() | (p <= 0)
    return {
        "bad_key": F.col(Q.date).isNull() | F.col(Q.ticker).isNull(),
        "unpriced_odd_lot": odd_unpriced,
        "bad_price": ~odd_unpriced & bad_price,
        "bad_range": F.coalesce(F.col(Q.high) < F.col(Q.low), F.lit(False)),
    }


def bronze_gate_counts(snapshot_trades: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: trades and the violation counts of the bronze gate.

    ``years`` lists the years to report (one ``year`` column); a year with no
    trade records reports zeros and fails.
    """
    t = parse_trades_lenient(snapshot_trades)
    counts = t.groupBy("year").agg(
        F.count(F.lit(1)).alias("trades"),
        *[F.count_if(test).alias(name) for name, test in gate_violations().items()],
    )
    out = years.join(counts, "year", "left").na.fill(0, ["trades", "bad_key", "unpriced_odd_lot", "bad_price", "bad_range"])
    passed = (F.col("trades") > 0) & (F.col("bad_key") == 0) & (F.col("bad_price") == 0) & (F.col("bad_range") == 0)
    return out.select(
        F.col("year").cast("int"),
        F.col("trades").cast("bigint"),
        F.col("bad_key").cast("bigint"),
        F.col("unpriced_odd_lot").cast("bigint"),
        F.col("bad_price").cast("bigint"),
        F.col("bad_range").cast("bigint"),
        passed.alias("passed"),
    )
