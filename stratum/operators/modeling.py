"""Gold flight model: airport dimension, flight fact and the wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.time import weekday_name
from stratum.operators.contract import PLAUSIBLE_MAX, PLAUSIBLE_MIN
from stratum.operators.dedupe import keep_one_per_key
from stratum.operators.flights import (
    CANCELLED,
    CODE_COLUMNS,
    COMPLETED,
    TIME_COLUMNS,
    time_parts,
    usable_code,
)

ON_TIME_MINUTES = 15
BRAZIL_PATTERN = "^S[BDIJNSW]"
DOMESTIC_LINES = ("N", "C")
INTERNATIONAL_LINES = ("I", "G")


def unique_airports(registry: DataFrame) -> DataFrame:
    """One registry row per usable code: the smallest name (NULL names last)."""
    rows = registry.filter(usable_code(F.col("icao"))).select("icao", "nome", "municipio", "uf")
    return keep_one_per_key(rows, ["icao"], [F.col("nome").isNull(), F.col("nome")])


def country_of(code: Column) -> Column:
    """``Brasil`` for codes of Brazilian aerodromes, else ``Exterior``."""
    return F.when(code.rlike(BRAZIL_PATTERN), "Brasil").otherwise("Exterior")


def airport_name(code: Column, registered_name: Column, registered: Column) -> Column:
    """The registered name; a label with the code for airports that have none."""
    return F.coalesce(F.when(registered, registered_name), F.concat(F.lit("AEROPORTO FORA DO CADASTRO ANAC ("), code, F.lit(")")))


def airport_keys(flights: DataFrame) -> DataFrame:
    """Distinct usable codes seen as origin or destination, from one scan."""
    code = F.explode(F.array("icao_origem", "icao_destino")).alias("icao_aeroporto")
    return flights.select(code).filter(usable_code(F.col("icao_aeroporto"))).distinct()


def airport_dimension(flights: DataFrame, registry: DataFrame, processed_at: Column) -> DataFrame:
    """One row per airport code seen in flights, enriched from the registry."""
    reg = unique_airports(registry).select(
        F.col("icao").alias("_icao"), "nome", "municipio", "uf", F.lit(True).alias("_registered")
    )
    keys = airport_keys(flights)
    joined = keys.join(reg, keys["icao_aeroporto"] == reg["_icao"], "left")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    code = F.col("icao_aeroporto")
    return joined.select(
        code,
        airport_name(code, F.col("nome"), registered).alias("nome_aeroporto"),
        F.col("municipio").alias("municipio_aeroporto"),
        F.col("uf").alias("uf_aeroporto"),
        country_of(code).alias("pais_aeroporto"),
        registered.alias("no_cadastro_anac"),
        processed_at.cast("timestamp").alias("_processado_em"),
    )


def preferred_carriers(carriers: DataFrame) -> DataFrame:
    """One carrier row per usable code: active first, then the smallest name."""
    rows = carriers.filter(usable_code(F.col("icao"))).select("icao", "razao_social", "origem_cadastro", "situacao")
    active_first = F.when(F.col("situacao") == "ATIVA", 0).otherwise(1)
    return keep_one_per_key(rows, ["icao"], [active_first, F.col("razao_social").isNull(), F.col("razao_social")])


DEDUPE_KEYS = [*CODE_COLUMNS, *TIME_COLUMNS, "situacao_voo"]


def dedupe_flights(silver: DataFrame) -> DataFrame:
    """One row per flight identity (six codes, four times and the status,
    NULLs equal): the earliest loaded, with its reason code and source file.
    Ties on the load time keep the smallest reason code, then file name. The
    other silver columns are functions of the identity and are not carried."""
    rows = silver.select(*DEDUPE_KEYS, "_ingerido_em", "codigo_justificativa", "_arquivo_origem")
    return keep_one_per_key(rows, DEDUPE_KEYS, [F.col("_ingerido_em")])


def flight_identities(silver: DataFrame) -> DataFrame:
    """One row per flight identity with its earliest load time.

    Every fact column is a function of the identity, so only the identity is
    kept through the shuffle; the aggregate buffers are a timestamp and two
    integers, which Spark combines in a hash table on the map side (copies and
    hot keys collapse before the exchange). The delay minutes travel as
    aggregate values rather than being recomputed from the keys: a report's
    filter on them then stays above the aggregate instead of being pushed
    into the scan as repeated copies of the time parsing.
    """
    keyed = silver.groupBy(*DEDUPE_KEYS).agg(
        F.min("_ingerido_em").alias("_ingerido_em"),
        F.min("atraso_partida_min").alias("atraso_partida_min"),
        F.min("atraso_chegada_min").alias("atraso_chegada_min"),
    )
    return keyed.select(
        *CODE_COLUMNS,
        *[c for t in TIME_COLUMNS for c in time_parts(t)],
        "situacao_voo",
        "atraso_partida_min",
        "atraso_chegada_min",
        F.try_subtract("atraso_partida_min", "atraso_chegada_min").alias("minutos_recuperados"),
        "_ingerido_em",
    )


FACT_COLUMNS = [
    "icao_empresa",
    "nome_companhia",
    "cadastro_companhia",
    "numero_voo",
    "codigo_di",
    "descricao_di",
    "codigo_tipo_linha",
    "descricao_tipo_linha",
    "escopo_voo",
    "icao_origem",
    "icao_destino",
    "rota",
    "partida_prevista",
    "partida_prevista_data",
    "partida_prevista_hora",
    "hora_partida_prevista",
    "dia_semana",
    "mes_referencia",
    "partida_real",
    "chegada_prevista",
    "chegada_real",
    "atraso_partida_min",
    "atraso_chegada_min",
    "minutos_recuperados",
    "atraso_fora_de_faixa",
    "partida_pontual",
    "chegada_pontual",
    "situacao_voo",
    "voo_cancelado",
    "voo_realizado",
    "_processado_em",
]


def _outside(c: Column) -> Column:
    return F.coalesce((c < PLAUSIBLE_MIN) | (c > PLAUSIBLE_MAX), F.lit(False))


def _code_labels(codes: DataFrame, domain: str, alias: str) -> DataFrame:
    return codes.filter(F.col("dominio") == domain).select(
        F.col("codigo").alias(f"_{alias}_code"), F.col("descricao").alias(f"_{alias}_desc")
    )


def _label(code: Column, desc: Column) -> Column:
    return F.coalesce(desc, F.concat(F.lit("Codigo nao catalogado ("), code, F.lit(")")))


def flight_fact(silver: DataFrame, carriers: DataFrame, codes: DataFrame, processed_at: Column) -> DataFrame:
    """Deduplicated flights with masked metrics, on-time flags, carrier and
    code labels, scope and calendar columns.

    Lookups (one row per carrier code, thirteen code rows) join by key; the
    planner broadcasts them while they stay under the broadcast threshold.
    """
    ids = flight_identities(silver)
    out_of_range = _outside(F.col("atraso_partida_min")) | _outside(F.col("atraso_chegada_min"))
    masked = ("atraso_partida_min", "atraso_chegada_min", "minutos_recuperados")
    flagged = ids.withColumn("atraso_fora_de_faixa", out_of_range)
    base = flagged.select(
        *[F.when(~F.col("atraso_fora_de_faixa"), F.col(c)).alias(c) if c in masked else F.col(c) for c in flagged.columns]
    )
    pref = preferred_carriers(carriers).select(
        F.col("icao").alias("_c_icao"), F.col("razao_social").alias("_c_name"), F.col("origem_cadastro").alias("_c_origin")
    )
    di = _code_labels(codes, "codigo_di", "di")
    lt = _code_labels(codes, "codigo_tipo_linha", "lt")
    j = (
        base.join(pref, base["icao_empresa"] == pref["_c_icao"], "left")
        .join(di, F.col("codigo_di") == F.col("_di_code"), "left")
        .join(lt, F.col("codigo_tipo_linha") == F.col("_lt_code"), "left")
    )
    line = F.col("codigo_tipo_linha")
    return j.select(
        "icao_empresa",
        F.coalesce(F.col("_c_name"), F.concat(F.lit("COMPANHIA NAO CADASTRADA ("), F.col("icao_empresa"), F.lit(")"))).alias(
            "nome_companhia"
        ),
        F.col("_c_origin").alias("cadastro_companhia"),
        "numero_voo",
        "codigo_di",
        _label(F.col("codigo_di"), F.col("_di_desc")).alias("descricao_di"),
        "codigo_tipo_linha",
        _label(line, F.col("_lt_desc")).alias("descricao_tipo_linha"),
        F.when(line.isin(*DOMESTIC_LINES), "Domestico")
        .when(line.isin(*INTERNATIONAL_LINES), "Internacional")
        .otherwise("Nao classificado")
        .alias("escopo_voo"),
        "icao_origem",
        "icao_destino",
        F.concat(F.col("icao_origem"), F.lit(" - "), F.col("icao_destino")).alias("rota"),
        "partida_prevista",
        "partida_prevista_data",
        "partida_prevista_hora",
        F.hour("partida_prevista").cast("int").alias("hora_partida_prevista"),
        weekday_name(F.col("partida_prevista_data")).alias("dia_semana"),
        F.date_trunc("MONTH", F.col("partida_prevista_data").cast("timestamp")).alias("mes_referencia"),
        "partida_real",
        "chegada_prevista",
        "chegada_real",
        "atraso_partida_min",
        "atraso_chegada_min",
        "minutos_recuperados",
        "atraso_fora_de_faixa",
        (F.col("atraso_partida_min") <= ON_TIME_MINUTES).alias("partida_pontual"),
        (F.col("atraso_chegada_min") <= ON_TIME_MINUTES).alias("chegada_pontual"),
        "situacao_voo",
        (F.col("situacao_voo") == CANCELLED).alias("voo_cancelado"),
        (F.col("situacao_voo") == COMPLETED).alias("voo_realizado"),
        processed_at.cast("timestamp").alias("_processado_em"),
    )


AIRPORT_ATTRIBUTES = ["nome_aeroporto", "municipio", "uf", "pais"]


def _airport_side(fact: DataFrame, lookup: DataFrame, code_col: str, suffix: str) -> DataFrame:
    """Adds the four airport attributes of one end of the flight, exactly as
    the airport dimension defines them for that code."""
    lk = lookup.select(
        F.col("icao").alias(f"_a_{suffix}"),
        F.col("nome").alias(f"_n_{suffix}"),
        F.col("municipio").alias(f"municipio_{suffix}"),
        F.col("uf").alias(f"uf_{suffix}"),
    )
    j = fact.join(lk, fact[code_col] == lk[f"_a_{suffix}"], "left")
    code = F.col(code_col)
    in_dim = usable_code(code)
    registered = F.col(f"_a_{suffix}").isNotNull()
    return j.select(
        *fact.columns,
        F.when(in_dim, airport_name(code, F.col(f"_n_{suffix}"), registered)).alias(f"nome_aeroporto_{suffix}"),
        f"municipio_{suffix}",
        f"uf_{suffix}",
        F.when(in_dim, country_of(code)).alias(f"pais_{suffix}"),
    )


WIDE_COLUMNS = [
    *[c for c in FACT_COLUMNS if c not in ("cadastro_companhia", "rota")],
    "rota_icao",
    "nome_aeroporto_origem",
    "municipio_origem",
    "uf_origem",
    "pais_origem",
    "nome_aeroporto_destino",
    "municipio_destino",
    "uf_destino",
    "pais_destino",
    "rota_municipios",
]


def wide_table(fact: DataFrame, airport_registry: DataFrame) -> DataFrame:
    """The fact with the airport dimension's attributes at both ends.

    The dimension row of a code is a function of the code and its registry
    row, so the attributes are resolved against the one-row-per-code registry
    directly: the fact is scanned once, and neither side of the join grows
    with the flights.
    """
    lookup = unique_airports(airport_registry)
    w = _airport_side(fact, lookup, "icao_origem", "origem")
    w = _airport_side(w, lookup, "icao_destino", "destino")
    city_o = F.coalesce(F.col("municipio_origem"), F.col("icao_origem"))
    city_d = F.coalesce(F.col("municipio_destino"), F.col("icao_destino"))
    return w.withColumnRenamed("rota", "rota_icao").withColumn(
        "rota_municipios", F.concat(city_o, F.lit(" - "), city_d)
    ).select(*WIDE_COLUMNS)
