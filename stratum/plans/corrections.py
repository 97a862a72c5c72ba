"""A stored delay report that later loads of flight files keep current.

The store is a folder with the silver flights, one partition per monthly file,
and the report's sums per carrier and month. A load brings corrected flights of
some files. Only those files are read for the merge, and the report changes by
what the load adds to and takes from the flight fact; it is not computed again.

A flight is in the fact as long as any stored row tells of it, so a row that
goes counts only if no other row, of any file, is the same flight.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.numeric import rounded_mean, rounded_percent
from stratum.operators import modeling as M
from stratum.operators import reloads as RL
from stratum.operators import reports as R
from stratum.operators.quality import row_digest
from stratum.sources import writers as W

FILE = "_arquivo_origem"
GROUP = ["nome_companhia", "mes_referencia"]
DIGEST = ["_digest1", "_digest2"]

# Turns silver flights into the wide flight table.
ToWide = Callable[[DataFrame], DataFrame]


def _same(keys: Sequence[str]):
    """A join condition on ``keys``, NULLs equal, with the right side's columns
    named as by ``_keys``."""
    condition = F.lit(True)
    for i, key in enumerate(keys):
        condition = condition & F.col(key).eqNullSafe(F.col(f"_key{i}"))
    return condition


def _keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*[F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)])


def merge_load(stored: DataFrame, load: DataFrame) -> DataFrame:
    """The rows of the newest load of every flight. Stored rows stay where both
    sides hold the same load, so that a load merged again changes nothing."""
    both = stored.withColumn("_kept", F.lit(1)).unionByName(load.withColumn("_kept", F.lit(0)))
    newest = both.groupBy(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(RL.FLIGHT_IDENTITY)]).agg(
        F.max(F.struct("_ingerido_em", "_kept")).alias("_newest")
    )
    return both.join(newest, _same(RL.FLIGHT_IDENTITY) & (F.struct("_ingerido_em", "_kept") == F.col("_newest")), "left_semi").drop("_kept")


def _moved_flights(touched: DataFrame, merged: DataFrame, others: DataFrame) -> DataFrame:
    """The flights that only the old (``_new`` 0) or only the merged rows (1)
    of the touched files tell of, and no row of the ``others``. Each is 16
    bytes, so that whole rows of the store need not meet."""
    digest = row_digest(M.DEDUPE_KEYS)
    sides = touched.select(*digest, F.lit(0).alias("_new")).unionByName(merged.select(*digest, F.lit(1).alias("_new")))
    one_side = sides.groupBy(*DIGEST).agg(F.min("_new").alias("_new"), F.max("_new").alias("_last")).filter("_new = _last")
    return one_side.drop("_last").join(others.select(*digest), DIGEST, "left_anti")


def _paths(store: str) -> tuple[str, str]:
    return f"{store.rstrip('/')}/silver", f"{store.rstrip('/')}/report"


def _newest_report(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    versions = spark.read.parquet(_paths(store)[1])
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == newest).drop("version"), newest


def store_report(silver: DataFrame, store: str, to_wide: ToWide) -> None:
    """Start a store from silver flights: the flights and the report's sums."""
    flights, report = _paths(store)
    W.write_partitions(silver, flights, [FILE])
    stored = silver.sparkSession.read.schema(silver.schema).parquet(flights)
    W.refresh_table(R.report_sums(to_wide(stored), GROUP), f"{report}/version=0")


def apply_load(spark: SparkSession, load: DataFrame, store: str, to_wide: ToWide) -> None:
    """Merge a load of silver flights into the store and correct the report.

    Loads may come in any order, together or again. The report is written as a
    new version before the flights; if a run stops in between, start the store
    afresh with ``store_report``.
    """
    flights, report = _paths(store)
    silver = spark.read.schema(load.schema).parquet(flights)
    # A load covers few files; the stored flights are not shuffled to find theirs.
    files = F.broadcast(_keys(load, [FILE]).distinct())
    touched = silver.join(files, _same([FILE]), "left_semi")
    staged = f"{store.rstrip('/')}/staged/{_newest_report(spark, store)[1] + 1}"
    W.refresh_table(merge_load(touched, load), staged)
    merged = spark.read.schema(load.schema).parquet(staged)

    others = silver.join(files, _same([FILE]), "left_anti")
    moved = f"{store.rstrip('/')}/moved/{_newest_report(spark, store)[1] + 1}"
    W.refresh_table(_moved_flights(touched, merged, others), moved)
    added, gone = (
        rows.withColumns(dict(zip(DIGEST, row_digest(M.DEDUPE_KEYS))))
        .join(spark.read.parquet(moved).filter(F.col("_new") == new), DIGEST, "left_semi")
        .drop(*DIGEST)
        for rows, new in ((merged, 1), (touched, 0))
    )
    changes = R.report_sums(to_wide(added), GROUP)
    minus = R.report_sums(to_wide(gone), GROUP)
    sums = [c for c in changes.columns if c not in GROUP]
    before, version = _newest_report(spark, store)
    after = before.unionByName(changes).unionByName(minus.select(*GROUP, *[(-F.col(c)).alias(c) for c in sums]))
    after = after.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in sums])
    W.refresh_table(after, f"{report}/version={version + 1}")
    W.write_partitions(merged, flights, [FILE])


def report_changes(spark: SparkSession, store: str) -> DataFrame:
    """Every figure of the report as first stored and as it is now."""
    versions = spark.read.parquet(_paths(store)[1])
    now = versions.agg(F.max("version")).first()[0]

    def side(version: int, name: str) -> DataFrame:
        return versions.filter((F.col("version") == version) & (F.col("voos") > 0)).select(
            *GROUP,
            F.col("voos").alias(f"voos_{name}"),
            rounded_mean("_delay_sum", "_delay_n").alias(f"atraso_medio_{name}"),
            rounded_percent("_late", "_measured").alias(f"pct_atrasados_{name}"),
            rounded_percent("_cancelled", "voos").alias(f"pct_cancelados_{name}"),
        )

    before, after = side(0, "antes"), side(now, "depois")
    figures = [f"{measure}_{name}" for measure in ("voos", "atraso_medio", "pct_atrasados", "pct_cancelados") for name in ("antes", "depois")]
    rows = before.unionByName(after, allowMissingColumns=True).groupBy(*GROUP).agg(*[F.max(f).alias(f) for f in figures])
    return rows.select(*GROUP, *[F.coalesce(f, F.lit(0).cast("bigint")).alias(f) if f.startswith("voos") else f for f in figures])
