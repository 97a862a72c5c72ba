"""Delay, punctuality and recovery reports over the wide flight table.

Shared measures: ``voos`` counts every row (cancelled and unmeasured
included); the mean delay skips NULL delays; a share late or on time divides
by rows with a non-NULL on-time flag and is NULL when there are none; a share
cancelled divides by all rows. Every figure is rounded half away from zero
from exact integer sums. All reports are grouped aggregates: partial on the
map side, then one shuffle of group-sized rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.numeric import rounded_mean, rounded_percent, rounded_ratio
from stratum.functions.time import WEEKDAY_NAMES

DELAY = "atraso_partida_min"
ON_TIME = "partida_pontual"


def _partials(measure: str = DELAY) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("voos"),
        F.sum(measure).alias("_delay_sum"),
        F.count(measure).alias("_delay_n"),
        F.count_if(F.col(ON_TIME) == F.lit(False)).alias("_late"),
        F.count_if(F.col(ON_TIME) == F.lit(True)).alias("_on_time"),
        F.count(ON_TIME).alias("_measured"),
        F.count_if(F.col("voo_cancelado") == F.lit(True)).alias("_cancelled"),
    ]


_PARTIAL_NAMES = ("voos", "_delay_sum", "_delay_n", "_late", "_on_time", "_measured", "_cancelled")


def _mean_delay() -> Column:
    return rounded_mean(F.col("_delay_sum"), F.col("_delay_n")).alias("atraso_medio_min")


def _pct_late() -> Column:
    return rounded_percent(F.col("_late"), F.col("_measured")).alias("pct_atrasados")


def _pct_on_time() -> Column:
    return rounded_percent(F.col("_on_time"), F.col("_measured")).alias("pct_pontuais")


def _pct_cancelled() -> Column:
    return rounded_percent(F.col("_cancelled"), F.col("voos")).alias("pct_cancelados")


def delay_summary(wide: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Flights, mean departure delay and share late per group."""
    return wide.groupBy(*keys).agg(*_partials())


def report_sums(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group the sums that the delay reports are made of. They can be added
    to and subtracted from each other."""
    return wide.groupBy(*keys).agg(*[F.coalesce(p, F.lit(0).cast("bigint")).alias(p_name) for p, p_name in zip(_partials(), _PARTIAL_NAMES)])


def top_groups(df: DataFrame, measure: str, keys: Sequence[str], k: int, descending: bool = True) -> DataFrame:
    """The ``k`` groups with the highest (or lowest) rounded measure, NULLs
    last; group keys break ties so the result is repeatable."""
    order = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return df.orderBy(order, *[F.col(c).asc_nulls_first() for c in keys]).limit(k)


def delay_by_airport(wide: DataFrame, min_n: int = 5000, k: int = 10) -> DataFrame:
    keys = ["nome_aeroporto_origem", "municipio_origem", "uf_origem"]
    s = delay_summary(wide.filter(F.col("pais_origem") == "Brasil"), keys).filter(F.col("voos") >= min_n)
    return top_groups(s.select(*keys, "voos", _mean_delay(), _pct_late()), "pct_atrasados", keys, k)


def delay_by_route(wide: DataFrame, min_n: int = 2000, k: int = 10) -> DataFrame:
    keys = ["rota_municipios", "rota_icao"]
    s = delay_summary(wide.filter(F.col("escopo_voo") == "Domestico"), keys).filter(F.col("voos") >= min_n)
    return top_groups(s.select(*keys, "voos", _mean_delay(), _pct_late()), "atraso_medio_min", keys, k)


def delay_by_hour(wide: DataFrame) -> DataFrame:
    s = delay_summary(wide.filter(F.col("hora_partida_prevista").isNotNull()), [F.col("hora_partida_prevista").alias("hora")])
    return s.select(F.col("hora").cast("int"), "voos", _mean_delay(), _pct_late()).orderBy("hora")


def delay_by_weekday(wide: DataFrame) -> DataFrame:
    s = delay_summary(wide.filter(F.col("dia_semana").isNotNull()), ["dia_semana"])
    order = F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("dia_semana")).cast("int")
    return s.select("dia_semana", order.alias("dia_ordem"), "voos", _mean_delay(), _pct_late()).orderBy("dia_ordem")


def delay_by_scope(wide: DataFrame) -> DataFrame:
    s = delay_summary(wide, ["escopo_voo"])
    return s.select("escopo_voo", "voos", _mean_delay(), _pct_late()).orderBy(F.col("voos").desc(), "escopo_voo")


def carrier_scorecard(wide: DataFrame, min_n: int = 10000) -> DataFrame:
    s = delay_summary(wide, ["nome_companhia"]).filter(F.col("voos") >= min_n)
    return s.select("nome_companhia", "voos", _pct_cancelled(), _pct_on_time(), _mean_delay()).orderBy(
        F.col("pct_pontuais").desc_nulls_last(), "nome_companhia"
    )


def monthly_punctuality_by_carrier(wide: DataFrame) -> DataFrame:
    keys = ["nome_companhia", "mes_referencia"]
    s = delay_summary(wide.filter(F.col("mes_referencia").isNotNull()), keys)
    return s.select(*keys, "voos", _pct_cancelled(), _pct_on_time())


def airport_traffic_by_month(wide: DataFrame) -> DataFrame:
    rows = wide.filter(F.col("icao_origem").isNotNull() & F.col("mes_referencia").isNotNull())
    # The airport name is a function of the code, so grouping by it adds no
    # groups and keeps every aggregate buffer numeric (a hash aggregate).
    s = rows.groupBy("icao_origem", "mes_referencia", "nome_aeroporto_origem").agg(*_partials())
    return s.select(
        "icao_origem", "mes_referencia", "nome_aeroporto_origem", "voos", F.col("_cancelled").cast("bigint").alias("cancelados"), _pct_late()
    )


def delay_subtotals(wide: DataFrame) -> DataFrame:
    """Flights, mean delay and shares late and cancelled by carrier, origin
    airport and month, with every subtotal and the grand total.

    The three flags tell what a row is split by, and thereby a NULL in the data
    from a subtotal. Flights are summed per finest group first, so only those
    sums are repeated for the eight levels."""
    keys = {"nome_companhia": "por_companhia", "icao_origem": "por_origem", "mes_referencia": "por_mes"}
    finest = wide.groupBy(*keys).agg(*_partials())
    sums = [F.sum(c).alias(c) for c in finest.columns if c not in keys]
    s = finest.cube(*keys).agg(*sums, *[(F.grouping(key) == 0).alias(flag) for key, flag in keys.items()])
    return s.select(*keys, *keys.values(), "voos", _mean_delay(), _pct_late(), _pct_cancelled())


def scope_gap_by_airport(wide: DataFrame, min_n: int = 2000, k: int = 10) -> DataFrame:
    keys = ["nome_aeroporto_origem", "municipio_origem"]
    dom = F.col("escopo_voo") == "Domestico"
    intl = F.col("escopo_voo") == "Internacional"
    s = (
        wide.filter(F.col("pais_origem") == "Brasil")
        .groupBy(*keys)
        .agg(
            F.count_if(dom).alias("voos_domesticos"),
            F.count_if(intl).alias("voos_internacionais"),
            F.sum(F.when(dom, F.col(DELAY))).alias("_ds"),
            F.count(F.when(dom, F.col(DELAY))).alias("_dn"),
            F.sum(F.when(intl, F.col(DELAY))).alias("_is"),
            F.count(F.when(intl, F.col(DELAY))).alias("_in"),
        )
        .filter((F.col("voos_domesticos") >= min_n) & (F.col("voos_internacionais") >= min_n))
    )
    # Difference of the unrounded means as one exact fraction.
    ds, dn, is_, in_ = (F.col(c).cast("decimal(19,0)") for c in ("_ds", "_dn", "_is", "_in"))
    gap_num = is_ * dn - ds * in_
    gap_den = in_ * dn
    out = s.select(
        *keys,
        F.col("voos_domesticos").cast("bigint"),
        F.col("voos_internacionais").cast("bigint"),
        rounded_mean(F.col("_ds"), F.col("_dn")).alias("atraso_domestico"),
        rounded_mean(F.col("_is"), F.col("_in")).alias("atraso_internacional"),
        rounded_ratio(gap_num, gap_den).alias("diferenca_min"),
    )
    return top_groups(out, "diferenca_min", keys, k)


def _recovery(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    measured = wide.filter(F.col("minutos_recuperados").isNotNull())
    s = measured.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("atraso_partida_min").alias("_d"),
        F.count("atraso_partida_min").alias("_dn"),
        F.sum("atraso_chegada_min").alias("_a"),
        F.count("atraso_chegada_min").alias("_an"),
        F.sum("minutos_recuperados").alias("_r"),
        F.count("minutos_recuperados").alias("_rn"),
    )
    return s.select(
        *keys,
        "voos",
        rounded_mean(F.col("_d"), F.col("_dn")).alias("atraso_saida_min"),
        rounded_mean(F.col("_a"), F.col("_an")).alias("atraso_chegada_min"),
        rounded_mean(F.col("_r"), F.col("_rn")).alias("recuperados_medio_min"),
    )


def recovery_by_carrier(wide: DataFrame, min_n: int = 10000) -> DataFrame:
    s = _recovery(wide, ["nome_companhia"]).filter(F.col("voos") >= min_n)
    return s.orderBy(F.col("recuperados_medio_min").desc_nulls_last(), "nome_companhia")


def recovery_by_route(wide: DataFrame, min_n: int = 2000, k: int = 10) -> DataFrame:
    keys = ["rota_municipios", "rota_icao"]
    s = _recovery(wide, keys).filter(F.col("voos") >= min_n)
    return top_groups(s, "recuperados_medio_min", keys, k, descending=False)


def recovery_outcomes(wide: DataFrame) -> DataFrame:
    rec = wide.filter(F.col("minutos_recuperados") > 0)
    arr = F.col("atraso_chegada_min")
    return rec.agg(
        F.count(F.lit(1)).alias("recuperou_algum_minuto"),
        F.count_if(arr <= 0).alias("chegou_adiantado_ou_no_horario"),
        F.count_if(arr > 0).alias("chegou_atrasado_mesmo_assim"),
        F.count_if(arr > 15).alias("chegou_atrasado_mais_de_15"),
    )


def unmeasured_by_status(wide: DataFrame) -> DataFrame:
    return wide.groupBy("situacao_voo").agg(
        F.count(F.lit(1)).alias("voos"), F.count_if(F.col(ON_TIME).isNull()).alias("partida_pontual_null")
    )


def delay_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of departure delay per origin airport.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hub airport holding a large share of flights is summarised on the map
    side; its rank error is at most n / ``accuracy``.
    """
    rows = fact.filter(F.col(DELAY).isNotNull())
    return rows.groupBy("icao_origem").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(DELAY, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(DELAY, 0.9, accuracy).cast("int").alias("p90"),
    )


def distinct_routes(wide: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Flights and an estimate of distinct routes per carrier (HyperLogLog++)."""
    return wide.groupBy("nome_companhia").agg(
        F.count(F.lit(1)).alias("voos"), F.approx_count_distinct("rota_icao", relative_sd).cast("bigint").alias("rotas")
    )


# Log2 of a sketch's registers: a standard error of 0.8 %.
_SKETCH_SIZE = 14


def daily_route_summaries(fact: DataFrame) -> DataFrame:
    """Per carrier and date of departure: flown flights and a sketch of their
    distinct routes. Sketches of any dates merge into one, so the summaries can
    be stored and asked about spans of days later, without the flights."""
    flown = fact.filter("voo_realizado and icao_empresa is not null and rota is not null and partida_prevista_data is not null")
    return flown.groupBy("icao_empresa", F.col("partida_prevista_data").alias("dia")).agg(
        F.count("*").alias("voos"), F.hll_sketch_agg("rota", _SKETCH_SIZE).alias("rotas")
    )


def network_size(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per carrier and date with a flight: the flights, and an estimate of the
    distinct routes, on the ``days`` dates that end with it."""
    span = Window.partitionBy("icao_empresa").orderBy(F.unix_date("dia")).rangeBetween(1 - days, 0)
    return summaries.select(
        "icao_empresa", "dia", F.sum("voos").over(span).alias("voos"), F.hll_sketch_estimate(F.hll_union_agg("rotas").over(span)).alias("rotas")
    )


def carrier_route_share(wide: DataFrame) -> DataFrame:
    """Per route and carrier: flights, the route's flights and the carrier's
    share of them (2 places). Route totals come from the per-(route, carrier)
    counts, so the second aggregation sees one row per carrier, not flights."""
    per = wide.filter(F.col("rota_icao").isNotNull()).groupBy("rota_icao", "nome_companhia").agg(F.count(F.lit(1)).alias("voos"))
    totals = per.groupBy("rota_icao").agg(F.sum("voos").alias("voos_rota"))
    return per.join(totals, "rota_icao").select(
        "rota_icao",
        "nome_companhia",
        "voos",
        F.col("voos_rota").cast("bigint"),
        rounded_percent(F.col("voos"), F.col("voos_rota")).alias("pct_rota"),
    )


DELAY_FACTORS = ("hora_partida_prevista", "codigo_tipo_linha", "dia_semana", "icao_origem", "icao_empresa")


def delay_factor_strength(fact: DataFrame) -> DataFrame:
    """How much of the variance in departure delay each factor explains, plain
    and adjusted for the number of its groups.

    Flights are combined per set of factor values first, so only those sums
    are repeated for each factor."""
    delay = F.col("atraso_partida_min").cast("decimal(38,0)")
    sums = fact.filter("atraso_partida_min is not null").groupBy(*DELAY_FACTORS).agg(
        F.count("*").alias("n"), F.sum(delay).alias("s"), F.sum(delay * delay).alias("q")
    )
    each = F.array(*[F.struct(F.lit(f).alias("fator"), F.col(f).cast("string").alias("valor")) for f in DELAY_FACTORS])
    groups = (
        sums.select(F.inline(each), "n", "s", "q")
        .groupBy("fator", "valor")
        .agg(F.sum("n").alias("n"), F.sum("s").cast("double").alias("s"), F.sum("q").cast("double").alias("q"))
    )
    whole = groups.groupBy("fator").agg(F.sum("n").alias("voos"), F.count("*").alias("grupos"), (F.sum("s") / F.sum("n")).alias("_mean"))
    # Squared distances to the overall mean: within a group, and of its mean.
    apart = F.col("s") / F.col("n") - F.col("_mean")
    inside = F.col("q") - F.col("s") * F.col("s") / F.col("n")
    parts = groups.join(whole, "fator").groupBy("fator", "voos", "grupos").agg(
        F.sum(F.col("n") * apart * apart).alias("_between"), F.sum(inside).alias("_within")
    )
    explained = F.try_divide(F.col("_between"), F.col("_between") + F.col("_within"))
    left = F.try_divide((F.col("voos") - 1).cast("double"), F.col("voos") - F.col("grupos"))
    return parts.select(
        "fator", "voos", "grupos", (100 * explained).alias("pct_explicado"), (100 * (1 - (1 - explained) * left)).alias("pct_ajustado")
    )


def evening_delay_inheritance(wide: DataFrame, min_days: int = 10) -> DataFrame:
    """Per Brazilian airport: the evening minutes of departure delay that come
    with one more minute in the morning, over days with flights in both."""
    delay, hour = F.col("atraso_partida_min"), F.col("hora_partida_prevista")
    days = (
        wide.filter((F.col("pais_origem") == "Brasil") & delay.isNotNull() & F.col("partida_prevista").isNotNull())
        .groupBy("icao_origem", F.to_date("partida_prevista").alias("_day"))
        .agg(F.avg(F.when(hour < 12, delay)).alias("m"), F.avg(F.when(hour >= 18, delay)).alias("e"))
        .filter("m is not null and e is not null")
    )
    varies = {c: F.min(c) < F.max(c) for c in ("m", "e")}
    return days.groupBy("icao_origem").agg(
        F.count("*").alias("dias"),
        F.avg("m").alias("atraso_manha"),
        F.avg("e").alias("atraso_noite"),
        F.when(varies["m"], F.try_divide(F.covar_pop("m", "e"), F.var_pop("m"))).alias("minutos_herdados"),
        F.when(varies["m"] & varies["e"], F.corr("m", "e")).alias("correlacao"),
    ).filter(F.col("dias") >= min_days)


def missed_connections(
    fact: DataFrame, min_wait: int = 45, max_wait: int = 180, min_transfer: int = 30
) -> DataFrame:
    """Per airport and carrier: connections between two of its flights, planned
    ``min_wait`` to ``max_wait`` minutes apart, and those missed because less
    than ``min_transfer`` minutes were left.

    Flights meet within slots of time as long as the span of waits, so a hub's
    flights are never all paired with each other."""
    times = ("partida_prevista", "partida_real", "chegada_prevista", "chegada_real")
    flown = fact.filter("voo_realizado and not atraso_fora_de_faixa and icao_empresa is not null")
    flown = flown.filter(" and ".join(f"{t} is not null" for t in times))

    def micros(name: str) -> Column:
        return F.unix_micros(F.col(name).cast("timestamp"))

    minute = 60_000_000
    slot = max(max_wait - min_wait, 1) * minute
    first = flown.filter("icao_destino is not null").select(
        "icao_empresa", F.col("icao_destino").alias("icao_aeroporto"), F.col("icao_origem").alias("_from"),
        micros("chegada_prevista").alias("_due"), micros("chegada_real").alias("_in"),
    )
    reach = F.sequence(F.floor((F.col("_due") + min_wait * minute) / slot), F.floor((F.col("_due") + max_wait * minute) / slot))
    second = flown.filter("icao_origem is not null and icao_destino is not null").select(
        "icao_empresa", F.col("icao_origem").alias("icao_aeroporto"), F.col("icao_destino").alias("_to"),
        micros("partida_prevista").alias("_leaves"), micros("partida_real").alias("_out"),
    ).withColumn("_slot", F.floor(F.col("_leaves") / slot))
    wait = F.col("_leaves") - F.col("_due")
    pairs = first.filter("_from is not null").withColumn("_slot", F.explode(reach)).join(second, ["icao_empresa", "icao_aeroporto", "_slot"]).filter(
        wait.between(min_wait * minute, max_wait * minute) & (F.col("_to") != F.col("_from"))
    )
    return pairs.groupBy("icao_aeroporto", "icao_empresa").agg(
        F.count("*").alias("conexoes"), F.count_if(F.col("_out") - F.col("_in") < min_transfer * minute).alias("perdidas")
    ).withColumn("pct_perdidas", rounded_percent("perdidas", "conexoes"))
