"""The flight data contract: registry flags, nine rules, audit and quarantine.

Rules only measure; nothing is dropped from silver. A rule whose result is
NULL counts as failed, so a flight with a NULL status is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.flights import usable_code

PLAUSIBLE_MIN, PLAUSIBLE_MAX = -120, 1440
KNOWN_STATUSES = ("REALIZADO", "CANCELADO")


def registry_keys(registry: DataFrame, code: str = "icao") -> DataFrame:
    """Distinct usable codes of a registry (so a code listed twice cannot
    multiply flights). Registries are reference lists: the planner broadcasts
    them while their size stays under the broadcast threshold and falls back to
    a shuffled join beyond it."""
    return registry.filter(usable_code(F.col(code))).select(F.col(code).alias("_key")).distinct()


def flag_references(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Adds ``empresa_no_cadastro``, ``origem_no_cadastro`` and
    ``destino_no_cadastro``; exact comparison, a NULL code gives false."""
    airport_keys = registry_keys(airports)
    carrier_keys = registry_keys(carriers)
    out = flights
    for flag, col, keys in (
        ("empresa_no_cadastro", "icao_empresa", carrier_keys),
        ("origem_no_cadastro", "icao_origem", airport_keys),
        ("destino_no_cadastro", "icao_destino", airport_keys),
    ):
        k = keys.withColumnRenamed("_key", f"_k_{flag}")
        out = out.join(k, out[col] == k[f"_k_{flag}"], "left")
        out = out.withColumn(flag, F.col(f"_k_{flag}").isNotNull()).drop(f"_k_{flag}")
    return out


def _plausible(c: Column) -> Column:
    return c.isNull() | c.between(PLAUSIBLE_MIN, PLAUSIBLE_MAX)


def rules() -> list[tuple[str, Column]]:
    """The nine contract rules, in order, as (name, passes) pairs."""
    pp, pr = F.col("partida_prevista"), F.col("partida_real")
    cp, cr = F.col("chegada_prevista"), F.col("chegada_real")
    return [
        ("horarios_previstos_presentes", pp.isNotNull() & cp.isNotNull()),
        ("situacao_voo_conhecida", F.col("situacao_voo").isin(*KNOWN_STATUSES)),
        ("chegada_prevista_depois_da_partida_prevista", (cp > pp) | pp.isNull() | cp.isNull()),
        ("chegada_real_depois_da_partida_real", (cr > pr) | pr.isNull() | cr.isNull()),
        ("atraso_partida_plausivel", _plausible(F.col("atraso_partida_min"))),
        ("atraso_chegada_plausivel", _plausible(F.col("atraso_chegada_min"))),
        ("empresa_no_cadastro_anac", F.col("empresa_no_cadastro")),
        ("aeroporto_origem_no_cadastro_anac", F.col("origem_no_cadastro")),
        ("aeroporto_destino_no_cadastro_anac", F.col("destino_no_cadastro")),
    ]


def passes(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def audit(flagged: DataFrame) -> DataFrame:
    """Rows passing and failing each rule, from one pass over the flights."""
    rs = rules()
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(passes(r)).alias(f"_p{i}") for i, (_, r) in enumerate(rs)]
    )
    per_rule = F.array(
        *[
            F.struct(F.lit(name).alias("regra"), F.lit(i + 1).alias("ordem"), F.col(f"_p{i}").alias("aprovadas"))
            for i, (name, _) in enumerate(rs)
        ]
    )
    return counts.select("_rows", F.explode(per_rule).alias("r")).select(
        "r.regra",
        F.col("r.ordem").cast("int").alias("ordem"),
        F.col("r.aprovadas").cast("bigint").alias("aprovadas"),
        (F.col("_rows") - F.col("r.aprovadas")).cast("bigint").alias("reprovadas"),
    )


def failed_rule_names(separator: str = " | ") -> Column:
    """Names of the failed rules in rule order, joined; empty when none."""
    return F.concat_ws(separator, *[F.when(~passes(r), F.lit(name)) for name, r in rules()])


def quarantine(flagged: DataFrame, quarantined_at: Column) -> DataFrame:
    """Failing rows with their reasons; the input is left untouched."""
    return (
        flagged.withColumn("motivos_quarentena", failed_rule_names())
        .filter(F.col("motivos_quarentena") != "")
        .withColumn("_quarentenado_em", quarantined_at.cast("timestamp"))
    )


def quarantine_by_rule(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows naming each rule (all nine listed, zero when none)."""
    rs = rules()
    reasons = F.split(F.col("motivos_quarentena"), r" \| ")
    counts = quarantined.agg(
        *[F.count_if(F.array_contains(reasons, name)).alias(f"_n{i}") for i, (name, _) in enumerate(rs)]
    )
    per_rule = F.array(
        *[F.struct(F.lit(name).alias("regra"), F.lit(i + 1).alias("ordem"), F.col(f"_n{i}").alias("voos")) for i, (name, _) in enumerate(rs)]
    )
    return counts.select(F.explode(per_rule).alias("r")).select(
        "r.regra", F.col("r.ordem").cast("int").alias("ordem"), F.col("r.voos").cast("bigint").alias("voos")
    )
