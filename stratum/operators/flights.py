"""Flight records and registries: the typed silver mirror.

Bronze flights hold every field as text. The silver mirror keeps every row
(it holds no business rule), parses the four wall-clock times, splits each
into a date and an ``HH:mm`` text and derives the delay minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.time import parse_wall_clock, whole_minutes

CODE_COLUMNS = ["icao_empresa", "numero_voo", "codigo_di", "codigo_tipo_linha", "icao_origem", "icao_destino"]
TIME_COLUMNS = ["partida_prevista", "partida_real", "chegada_prevista", "chegada_real"]
BRONZE_COLUMNS = [*CODE_COLUMNS, *TIME_COLUMNS, "situacao_voo", "codigo_justificativa", "_arquivo_origem", "_ingerido_em"]
METRIC_COLUMNS = ["atraso_partida_min", "atraso_chegada_min", "minutos_recuperados"]

SILVER_COLUMNS = [
    *CODE_COLUMNS,
    *[c for t in TIME_COLUMNS for c in (t, f"{t}_data", f"{t}_hora")],
    "situacao_voo",
    "codigo_justificativa",
    *METRIC_COLUMNS,
    "_arquivo_origem",
    "_ingerido_em",
    "_transformado_em",
]

TEXT_NULL = "null"
NO_REASON = "N/A"
CANCELLED = "CANCELADO"
COMPLETED = "REALIZADO"


def typed_flights(bronze: DataFrame) -> DataFrame:
    """Codes as text, the four times parsed, ``N/A`` reason read as NULL."""
    return bronze.select(
        *CODE_COLUMNS,
        *[parse_wall_clock(F.col(t)).alias(t) for t in TIME_COLUMNS],
        "situacao_voo",
        F.when(F.col("codigo_justificativa") == NO_REASON, F.lit(None).cast("string"))
        .otherwise(F.col("codigo_justificativa"))
        .alias("codigo_justificativa"),
        "_arquivo_origem",
        "_ingerido_em",
    )


def time_parts(t: str) -> list[Column]:
    """A time, its date and its ``HH:mm`` text."""
    return [F.col(t), F.to_date(t).alias(f"{t}_data"), F.date_format(t, "HH:mm").alias(f"{t}_hora")]


def delay_columns() -> list[Column]:
    """Whole minutes late at each end and the minutes recovered in flight;
    NULL where a difference is out of range."""
    dep = whole_minutes("partida_prevista", "partida_real")
    arr = whole_minutes("chegada_prevista", "chegada_real")
    return [dep.alias("atraso_partida_min"), arr.alias("atraso_chegada_min"), F.try_subtract(dep, arr).alias("minutos_recuperados")]


def silver_flights(bronze: DataFrame, transformed_at: Column) -> DataFrame:
    """Typed mirror of bronze flights, one row per bronze row."""
    typed = typed_flights(bronze)
    return typed.select(
        *CODE_COLUMNS,
        *[c for t in TIME_COLUMNS for c in time_parts(t)],
        "situacao_voo",
        "codigo_justificativa",
        *delay_columns(),
        "_arquivo_origem",
        "_ingerido_em",
        transformed_at.cast("timestamp").alias("_transformado_em"),
    )


CARRIER_COLUMNS = ["icao", "sigla_iata", "razao_social", "servico", "cidade", "uf", "situacao"]


def unify_carriers(national: DataFrame, foreign: DataFrame) -> DataFrame:
    """Both carrier registries stacked, every row kept, tagged by source."""

    def tagged(df: DataFrame, origin: str) -> DataFrame:
        return df.select(*CARRIER_COLUMNS, F.lit(origin).alias("origem_cadastro"), "_arquivo_origem", "_ingerido_em")

    return tagged(national, "nacional").unionByName(tagged(foreign, "estrangeira"))


def type_airports(registry: DataFrame) -> DataFrame:
    """Airport registry with a numeric altitude (decimal comma) and renamed
    state and coordinate columns; every row kept."""
    alt = F.replace(F.col("altitude"), F.lit(","), F.lit("."))
    return registry.select(
        "icao",
        "ciad",
        "nome",
        "municipio",
        F.col("uf").alias("uf_nome"),
        "municipio_servido",
        F.col("uf_servido").alias("uf_servido_nome"),
        F.col("latitude").alias("latitude_dms"),
        F.col("longitude").alias("longitude_dms"),
        F.when(F.trim(alt).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), F.trim(alt).try_cast("double")).alias("altitude_m"),
        "situacao",
        "_ingerido_em",
    )


def usable_code(c: Column) -> Column:
    """A registry code that can be matched: present and not the empty text."""
    return c.isNotNull() & (c != "")
