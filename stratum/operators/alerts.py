"""Alerts on tickers that stop trading or keep falling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ticker_alerts(daily: DataFrame, silent_days: int = 10, falls: int = 5) -> DataFrame:
    """One row per alert, from daily candles.

    ``sem_negocio``: at least ``silent_days`` trading days in a row without a
    candle of the ticker; a gap that lasts to the latest trading day counts.
    ``queda``: at least ``falls`` candles in a row that each close below the one
    before. ``desde`` is the ticker's last candle before the gap or run, ``em``
    the day on which it became an alert and ``dias`` its full length.

    The windows are per ticker, whose candles the calendar bounds. Trading days
    are numbered once, and a day's number finds its date again by an equi-join.
    """
    days = daily.select("time").distinct().select("time", F.row_number().over(Window.orderBy("time")).alias("_n"))
    by_time = Window.partitionBy("ticker").orderBy("time")
    # One row per trading day: some 250 a year.
    numbered = daily.select("ticker", "time", "close").join(F.broadcast(days), "time")
    after_last = days.agg(F.max("_n") + 1).scalar()
    silent = (
        numbered.withColumn("dias", F.coalesce(F.lead("_n").over(by_time), after_last) - F.col("_n") - 1)
        .filter(F.col("dias") >= silent_days)
        .withColumn("_at", F.col("_n") + silent_days)
        .join(F.broadcast(days.select(F.col("time").alias("em"), F.col("_n").alias("_at"))), "_at")
        .select("ticker", F.lit("sem_negocio").alias("alerta"), F.col("time").alias("desde"), "em", F.col("dias").cast("bigint"))
    )
    # A run starts at a candle that does not fall and holds the falls after it.
    steady = F.coalesce(F.col("close") >= F.lag("close").over(by_time), F.lit(True))
    runs = daily.select("ticker", "time", steady.cast("int").alias("_steady")).withColumn("_run", F.sum("_steady").over(by_time))
    place = F.row_number().over(Window.partitionBy("ticker", "_run").orderBy("time")) - 1
    falling = (
        runs.withColumn("_place", place)
        .groupBy("ticker", "_run")
        .agg(F.min("time").alias("desde"), F.max(F.when(F.col("_place") == falls, F.col("time"))).alias("em"), F.max("_place").alias("dias"))
        .filter(F.col("dias") >= falls)
        .select("ticker", F.lit("queda").alias("alerta"), "desde", "em", F.col("dias").cast("bigint"))
    )
    return silent.unionByName(falling)
