"""Lake catalog: datasets of the bronze, silver and gold layers, and
caller SQL over them with a row cap.

A dataset is a child folder of a layer that holds Parquet files and has no
``=`` in its name; Parquet files loose in a layer folder, or a layer holding
only partition folders, form the dataset ``data``. Only file paths and sizes
are listed: file contents are not read. SQL names a dataset ``layer.dataset``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import candles as C
from stratum.operators.dedupe import newest_snapshot
from stratum.operators.quotes import ROUND_LOT, TRADE_TYPE, Q
from stratum.session import materialize

LAYERS = ("bronze", "silver", "gold")
DEFAULT_MAX_ROWS = 1000
MAX_ROWS_LIMIT = 100_000


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z]+:(//)?", "", path).rstrip("/")


def parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root`` with its path relative to it and size."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length")
    )
    pattern = "^.*?" + re.escape(_strip_scheme(root)) + "/"
    return files.select(F.regexp_replace("path", pattern, "").alias("rel"), "length")


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset: layer, dataset, Parquet files and bytes."""
    files = parquet_files(spark, root)
    parts = F.split("rel", "/")
    layer = F.element_at(parts, 1)
    child = F.when(F.size(parts) > 2, F.element_at(parts, 2))
    dataset = F.when(child.isNull() | child.contains("="), F.lit("data")).otherwise(child)
    inv = (
        files.filter(layer.isin(*LAYERS))
        .groupBy(layer.alias("layer"), dataset.alias("dataset"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.count_if(child.isNull()).alias("_loose"))
        # Partition folders beside named datasets belong to none.
        .withColumn("_named", F.max(F.col("dataset") != "data").over(Window.partitionBy("layer")))
        .filter((F.col("dataset") != "data") | (F.col("_loose") > 0) | ~F.col("_named"))
        .drop("_loose", "_named")
    )
    clashes = (
        inv.groupBy("layer", F.lower("dataset").alias("folded"))
        .agg(F.collect_set("dataset").alias("names"))
        .filter(F.size("names") > 1)
        .collect()
    )
    if clashes:
        raise ValueError("dataset names differ only in case: " + "; ".join(f"{r['layer']}: {sorted(r['names'])}" for r in clashes))
    return inv.orderBy("layer", "dataset")


def register_lake_views(spark: SparkSession, root: str) -> list[str]:
    """Expose every dataset as the view ``layer.dataset`` and as the temporary
    view ``layer_dataset`` (columns merged by name, partition folders as
    columns). Views of the same names are replaced. Returns the names
    ``layer.dataset``."""
    root, names = root.rstrip("/"), []
    for row in lake_inventory(spark, root).select("layer", "dataset").collect():
        layer, dataset = row["layer"], row["dataset"]
        base = f"{root}/{layer}"
        path = f"{base}/{{*.parquet,*=*}}" if dataset == "data" else f"{base}/{dataset}"
        name = f"{layer}.`{dataset.replace('`', '``')}`"
        options = "'mergeSchema' = 'true'" + (f", 'basePath' = '{base}'" if dataset == "data" else "")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}` WITH ({options})")
        spark.table(name).createOrReplaceTempView(f"{layer}_{dataset}")
        names.append(f"{layer}.{dataset}")
    return names


def lake_query(
    spark: SparkSession, root: str, sql: str, max_rows: int = DEFAULT_MAX_ROWS, args: dict | None = None
) -> DataFrame:
    """Run a trusted caller's Spark SQL over the lake's views, capped at
    ``max_rows`` rows (at most 100,000). ``truncated`` is true when more rows
    exist; finding out reads one extra row, never the whole result."""
    if not (1 <= int(max_rows) <= MAX_ROWS_LIMIT):
        raise ValueError(f"max_rows must be within 1..{MAX_ROWS_LIMIT}")
    register_lake_views(spark, root)
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    # One run decides both the rows and the flag.
    kept = materialize(result.limit(int(max_rows) + 1))
    return kept.limit(int(max_rows)).withColumn("truncated", F.lit(kept.count() > int(max_rows)))


def reconcile_quote_layers(spark: SparkSession, root: str) -> DataFrame:
    """Where the trade lines of each file year went: per year of the bronze
    quotes the trades of its newest snapshot, its silver quotes, and the silver
    quotes that became daily candles or are no candle by rule.

    ``unexplained`` counts quotes that should have a candle and have none. A
    year that did not load has no silver quotes and ``repeated`` is NULL.
    """
    register_lake_views(spark, root)
    bronze = spark.table("bronze.cotacoes_historicas").filter("year is not null")
    trades = newest_snapshot(bronze).groupBy("year").agg(F.count_if(F.col("content").startswith(TRADE_TYPE)).alias("trades"))
    silver = spark.table("silver.cotacoes_historicas")
    daily = spark.table("gold.candles").filter(F.col("timeframe") == C.DAILY)
    daily = daily.select(F.col("ticker").alias("_ticker"), F.col("time").alias("_time"), F.col("close").alias("_close")).distinct()
    other = F.trim(Q.market) != ROUND_LOT
    valid = F.coalesce(C.is_valid_quote(), F.lit(False))
    matches = (F.trim(silver[Q.ticker]) == F.col("_ticker")) & (silver[Q.date] == F.col("_time")) & (silver[Q.close] == F.col("_close"))
    quotes = silver.join(daily, matches, "left").groupBy(F.col("year").alias("_year")).agg(
        F.count("*").alias("silver"),
        F.count_if(other).alias("other_market"),
        F.count_if(~other & ~valid).alias("invalid"),
        F.count_if(valid & F.col("_ticker").isNotNull()).alias("candles"),
    )
    counts = ["silver", "other_market", "invalid", "candles"]
    return trades.join(quotes, F.col("year") == F.col("_year"), "left").select(
        "year", "trades", F.coalesce("silver", F.lit(0)).alias("silver"), (F.col("trades") - F.col("silver")).alias("repeated"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts[1:]],
        F.coalesce(F.expr("silver - other_market - invalid - candles"), F.lit(0)).alias("unexplained"),
    )
