"""Catalog and run-log reports: documentation, tags, lineage, expectations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.numeric import rounded_percent

FILE_SOURCE = "(arquivo no volume)"


def documentation_coverage(column_docs: DataFrame, schemas: tuple[str, ...] = ("silver", "gold")) -> DataFrame:
    """Per table: columns, columns without a comment (NULL or empty), and the
    share documented to one place."""
    rows = column_docs.filter(F.col("table_schema").isin(*schemas))
    g = rows.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("colunas"),
        F.count_if(F.col("comment").isNull() | (F.col("comment") == "")).alias("sem_comentario"),
    )
    return g.select(
        "table_schema",
        "table_name",
        "colunas",
        "sem_comentario",
        rounded_percent(F.col("colunas") - F.col("sem_comentario"), F.col("colunas"), scale=1).alias("pct_documentado"),
    ).orderBy("table_schema", "table_name")


def tag_report(tags: DataFrame, schema: str = "gold") -> DataFrame:
    return (
        tags.filter(F.col("schema_name") == schema).select("table_name", "tag_name", "tag_value").orderBy("table_name", "tag_name")
    )


def lineage_source(source: str = "source_table_full_name"):
    c = F.col(source)
    return F.when(c.isNull() | (c == ""), F.lit(FILE_SOURCE)).otherwise(c)


def lineage_edges(events: DataFrame, prefix: str = "aerolake.", as_of: dt.date = dt.date(2025, 12, 31), days: int = 7) -> DataFrame:
    """Distinct recent source -> target edges under a name prefix."""
    rows = events.filter(
        F.col("target_table_full_name").startswith(prefix) & (F.col("event_date") >= F.date_sub(F.lit(as_of), days))
    )
    return (
        rows.select(lineage_source().alias("origem"), F.col("target_table_full_name").alias("destino"))
        .distinct()
        .orderBy("destino", "origem")
    )


def all_edges(events: DataFrame) -> DataFrame:
    """Distinct (origem, destino) over every event that wrote a table."""
    return (
        events.filter(F.col("target_table_full_name").isNotNull())
        .select(lineage_source().alias("origem"), F.col("target_table_full_name").alias("destino"))
        .distinct()
    )


EXPECTATIONS_SCHEMA = (
    "flow_progress struct<data_quality: struct<expectations: array<struct<"
    "name: string, dataset: string, passed_records: bigint, failed_records: bigint>>>>"
)


def expectation_report(events: DataFrame) -> DataFrame:
    """Pass and fail counts of each expectation in the latest contract run.

    The latest run is the update of the newest event of any type (ties: the
    greatest update id), found by a scalar aggregate; its progress events are
    parsed and exploded, one row per expectation entry.
    """
    latest = events.agg(F.max_by(F.col("origin.update_id"), F.struct("timestamp", F.col("origin.update_id")))).scalar()
    progress = events.filter((F.col("origin.update_id") == latest) & (F.col("event_type") == "flow_progress"))
    parsed = progress.select(F.from_json("details", EXPECTATIONS_SCHEMA).alias("d"))
    items = parsed.select(F.explode("d.flow_progress.data_quality.expectations").alias("e"))
    passed, failed = F.col("e.passed_records"), F.col("e.failed_records")
    return items.select(
        F.col("e.name").alias("regra"),
        F.col("e.dataset").alias("dataset"),
        passed.alias("aprovadas"),
        failed.alias("reprovadas"),
        rounded_percent(failed, passed + failed).alias("pct_reprovado"),
    ).orderBy(F.col("reprovadas").desc_nulls_last(), "regra", "dataset")
