"""What happens at an airport between flights: turnarounds, parked aircraft and
spells of disruption, from the flight fact.

The source doesn't record which aircraft flew, so these reports follow from the
times of landings and take-offs alone. A hub is never held by one task: its
movements are summed up per moment, then per hour or shorter slice, and only
the slices, whose number follows the calendar, are put in one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.asof import latest_before


def turnaround_times(fact: DataFrame) -> DataFrame:
    """Every departure with the latest earlier landing of its carrier at the
    airport: when it was, the whole minutes since, and how late it landed.

    Only flown flights with plausible delays take part, and round trips do not
    count as landings. Of landings at the same moment the most delayed counts.
    """
    flown = fact.filter("voo_realizado and not atraso_fora_de_faixa and icao_empresa is not null")
    departures = flown.filter("icao_origem is not null and partida_real is not null").select(
        "icao_empresa", "numero_voo", "icao_origem", "icao_destino", "partida_prevista", "partida_real", "atraso_partida_min"
    )
    landings = (
        flown.filter("icao_destino is not null and chegada_real is not null and not (icao_origem <=> icao_destino)")
        .groupBy("icao_empresa", F.col("icao_destino").alias("icao_origem"), F.col("chegada_real").alias("chegada_anterior"))
        .agg(F.max("atraso_chegada_min").alias("atraso_chegada_anterior"))
    )
    found = latest_before(departures, "partida_real", landings, "chegada_anterior", ["icao_empresa", "icao_origem"])
    waited = F.timestamp_diff("MINUTE", F.col("chegada_anterior"), F.col("partida_real"))
    return found.select(*departures.columns, "chegada_anterior", waited.alias("minutos_em_solo"), "atraso_chegada_anterior")


def aircraft_on_ground(fact: DataFrame) -> DataFrame:
    """Per airport and day: landings, take-offs, the fewest aircraft that must
    have been there at midnight, and the most that stood there at once.

    Every day stands alone. Movements of one moment count together. The count
    over a day is a running sum in two levels: within each hour, then over the
    day's 24 hours.
    """
    movements = F.array(
        F.struct(F.col("icao_destino").alias("icao_aeroporto"), F.col("chegada_real").alias("at"), F.lit(1).alias("landed")),
        F.struct(F.col("icao_origem").alias("icao_aeroporto"), F.col("partida_real").alias("at"), F.lit(0).alias("landed")),
    )
    moments = (
        fact.filter("voo_realizado").select(F.inline(movements)).filter("icao_aeroporto is not null and at is not null")
        .groupBy("icao_aeroporto", F.to_date("at").alias("dia"), F.hour("at").alias("_hour"), "at")
        .agg(F.sum("landed").alias("_in"), F.sum(1 - F.col("landed")).alias("_out"))
    )
    hour = Window.partitionBy("icao_aeroporto", "dia", "_hour").orderBy("at")
    hours = (
        moments.withColumn("_count", F.sum(F.col("_in") - F.col("_out")).over(hour))
        .groupBy("icao_aeroporto", "dia", "_hour")
        .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"), F.min("_count").alias("_low"), F.max("_count").alias("_high"))
    )
    day = Window.partitionBy("icao_aeroporto", "dia").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("_in") - F.col("_out")).over(day), F.lit(0))
    days = hours.withColumn("_before", before).groupBy("icao_aeroporto", "dia").agg(
        F.sum("_in").alias("pousos"),
        F.sum("_out").alias("decolagens"),
        F.greatest(-F.min(F.col("_before") + F.col("_low")), F.lit(0)).alias("no_inicio"),
        F.greatest(F.max(F.col("_before") + F.col("_high")), F.lit(0)).alias("_rise"),
    )
    return days.select("icao_aeroporto", "dia", "pousos", "decolagens", "no_inicio", (F.col("no_inicio") + F.col("_rise")).alias("pico"))


def disruption_episodes(fact: DataFrame, max_gap: int = 120, min_flights: int = 3) -> DataFrame:
    """Spells in which an airport's late or cancelled departures follow each
    other by at most ``max_gap`` minutes of schedule, with ``min_flights`` or
    more of them: their first and last schedule, the late and cancelled flights
    and all flights scheduled in between.

    The schedule is cut into slices of ``max_gap`` minutes. All disrupted
    flights of a slice belong to one spell, and a spell has some in each of its
    slices, so it is found from one row per airport and slice.
    """
    if max_gap < 1:
        raise ValueError("max_gap must be at least one minute")
    cancelled = F.coalesce("voo_cancelado", F.lit(False))
    late = ~cancelled & F.coalesce(~F.col("partida_pontual"), F.lit(False))
    minute = F.unix_date(F.to_date("at")).cast("bigint") * 1440 + F.hour("at") * 60 + F.minute("at")
    moments = (
        fact.filter("icao_origem is not null and partida_prevista is not null")
        .select("icao_origem", F.col("partida_prevista").alias("at"), late.cast("int").alias("late"), cancelled.cast("int").alias("cancelled"))
        .groupBy("icao_origem", F.floor(minute / max_gap).alias("slice"), "at")
        .agg(F.count("*").alias("n"), F.sum("late").alias("late"), F.sum("cancelled").alias("cancelled"))
    )
    slice_ = Window.partitionBy("icao_origem", "slice")
    disrupted = F.when(F.col("late") + F.col("cancelled") > 0, F.col("at"))
    slices = (
        moments.withColumns({"first": F.min(disrupted).over(slice_), "last": F.max(disrupted).over(slice_)})
        .filter("first is not null")
        .groupBy("icao_origem", "slice")
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("late").alias("late"), F.sum("cancelled").alias("cancelled"),
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("at") < F.col("first"), F.col("n")).otherwise(0)).alias("ahead"),
            F.sum(F.when(F.col("at") > F.col("last"), F.col("n")).otherwise(0)).alias("behind"),
        )
    )
    airport = Window.partitionBy("icao_origem").orderBy("slice")
    begins = F.coalesce(F.col("first") > F.lag("last").over(airport) + F.make_dt_interval(mins=F.lit(max_gap)), F.lit(True))
    spells = slices.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(airport))
    return spells.groupBy("icao_origem", "spell").agg(
        F.min("first").alias("inicio"),
        F.max("last").alias("fim"),
        F.sum("late").alias("atrasados"),
        F.sum("cancelled").alias("cancelados"),
        (F.sum("n") - F.min_by("ahead", "slice") - F.max_by("behind", "slice")).alias("voos"),
    ).filter(F.col("atrasados") + F.col("cancelados") >= min_flights).drop("spell")
