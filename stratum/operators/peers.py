"""Tickers that move alike: the peers of each ticker by correlated returns.

The correlations of all tickers are a matrix product of their returns, cut into
blocks of tickers. Each task multiplies two blocks and keeps the best peers of
their tickers; the calendar bounds the length of a row and the block size their
number, so a task's memory doesn't grow with the market.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TICKERS = 256


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, 0 where there is none, and where there is one."""
    returns, known = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for i, (when, values) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(days, when)
        returns[i, at], known[i, at] = values, 1.0
    return returns, known


def correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Days that each row of ``a`` shares with each of ``b``, and the Pearson
    correlation of both on these days: NaN where one never changes."""
    (x, in_x), (y, in_y) = a, b
    n = in_x @ in_y.T
    sum_x, sum_y, squares_x, squares_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
        # Where a spread is all but lost in rounding, it is worked out from the returns.
        unsure = (n > 0) & ~((spread_x > 1e-6 * squares_x) & (spread_y > 1e-6 * squares_y))
    for i, j in zip(*np.nonzero(unsure)):
        both = (in_x[i] > 0) & (in_y[j] > 0)
        own, other = x[i, both], y[j, both]
        constant = own.min() == own.max() or other.min() == other.max()
        found[i, j] = np.nan if constant else np.corrcoef(own, other)[0, 1]
    return n.astype(np.int64), np.clip(found, -1.0, 1.0)


def ticker_peers(daily: DataFrame, k: int = 5, min_days: int = 60, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For each ticker the ``k`` others whose daily returns correlate most with
    its own, over the days on which both have one: ``min_days`` at least.

    A pair in which one ticker's returns are all equal doesn't count. Of equal
    correlations the smaller name comes first. Tickers without a peer have no row.
    """
    close = F.col("close").cast("double")
    moves = daily.select("ticker", "time", (close / F.lag(close).over(Window.partitionBy("ticker").orderBy("time")) - 1).alias("_return"))
    series = (
        moves.filter("_return is not null")
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("time").alias("day"), "_return"))).alias("_moves"))
        # Fewer returns than that can't be shared with anyone.
        .filter(F.size("_moves") >= min_days)
        .select("ticker", F.col("_moves.day").alias("days"), F.col("_moves._return").alias("returns"))
    )
    blocks = -(-daily.select("ticker").distinct().count() // block_tickers) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    # Every unordered pair of blocks meets once.
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "ticker", "days", "returns"
    )

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        days = np.unique(np.concatenate(rows["days"].to_list()))
        first, second = (rows[rows["own"] == block] for block in (low, high))
        kept: list[tuple[str, str, int, float]] = []
        if len(first) and len(second):
            n, found = correlations(_matrix(first, days), _matrix(second, days))
            names, others = first["ticker"].to_list(), second["ticker"].to_list()
            found[(n < min_days) | (np.array(names, object)[:, None] == np.array(others, object)[None, :])] = np.nan
            sides = [(names, others, n, found), (others, names, n.T, found.T)]
            for own_names, peers, shared, values in sides[: 1 if low == high else 2]:
                by_name = np.array(sorted(range(len(peers)), key=peers.__getitem__))
                for ticker, row, counts in zip(own_names, values, shared):
                    order = by_name[np.argsort(-row[by_name], kind="stable")][:k]
                    kept += [(ticker, peers[j], int(counts[j]), float(row[j])) for j in order if not np.isnan(row[j])]
        return pd.DataFrame(kept, columns=["ticker", "par", "dias", "correlacao"], dtype=object)

    candidates = dealt.groupBy("low", "high").applyInPandas(best, "ticker string, par string, dias bigint, correlacao double")
    ranked = Window.partitionBy("ticker").orderBy(F.desc("correlacao"), "par")
    return candidates.withColumn("_rank", F.row_number().over(ranked)).filter(F.col("_rank") <= k).drop("_rank")
