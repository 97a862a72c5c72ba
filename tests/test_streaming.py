"""Streams stopped and restarted part-way reach the batch result."""

from pyspark.sql import functions as F

from stratum.operators import flights as FL
from stratum.operators import reports as R
from stratum.plans import flights, quotes
from stratum.sources.tables import read_table
from stratum.streaming import candles as SC
from stratum.streaming import corrections as SX
from stratum.streaming import delays as SD
from stratum.streaming import punctuality as SP
from stratum.streaming import quarantine as SQ
from tests.compare import rows_of_spark
from tests.quote_records import record


def _land(df, root, pieces, start, stop):
    key = F.abs(F.xxhash64(*df.columns)) % pieces
    for i in range(start, stop):
        df.filter(key == i).coalesce(1).write.mode("overwrite").parquet(f"{root}/piece={i:03d}")


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b, cols):
    assert sorted(rows_of_spark(a.select(*cols)), key=_key) == sorted(rows_of_spark(b.select(*cols)), key=_key)


def test_quarantine_stream_restart(spark, sf_tables, scratch):
    f = read_table(spark, sf_tables, "flight_records")
    carriers = FL.unify_carriers(read_table(spark, sf_tables, "national_carriers"), read_table(spark, sf_tables, "foreign_carriers"))
    airports = read_table(spark, sf_tables, "airport_registry")
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _land(f, src, 6, 0, 3)
    SQ.start_quarantine_stream(spark, src, airports, carriers, sink, ck, max_files_per_trigger=1).awaitTermination()
    _land(f, src, 6, 3, 6)
    SQ.start_quarantine_stream(spark, src, airports, carriers, sink, ck, max_files_per_trigger=1).awaitTermination()
    got = SQ.read_quarantine(spark, sink)
    want = flights.flight_quarantine(spark, sf_tables)
    cols = [c for c in want.columns if c not in ("_transformado_em", "_quarentenado_em")]
    _same(got, want, cols)


def test_punctuality_stream_restart(spark, sf_tables, scratch):
    f = read_table(spark, sf_tables, "flight_records")
    carriers = FL.unify_carriers(read_table(spark, sf_tables, "national_carriers"), read_table(spark, sf_tables, "foreign_carriers"))
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _land(f, src, 4, 0, 2)
    SP.start_punctuality_stream(spark, src, carriers, sink, ck).awaitTermination()
    _land(f, src, 4, 2, 4)
    SP.start_punctuality_stream(spark, src, carriers, sink, ck).awaitTermination()
    got = SP.read_punctuality(spark, sink)
    wide = flights.wide(spark, sf_tables)
    want = wide.groupBy("nome_companhia").agg(
        F.count(F.lit(1)).alias("voos"), F.count_if(F.col("partida_pontual")).alias("pontuais"), F.count("partida_pontual").alias("medidos")
    )
    _same(got, want, ["nome_companhia", "voos", "pontuais", "medidos"])


def test_delay_stream_restart(spark, odd_tables, scratch):
    f = read_table(spark, odd_tables, "flight_records")
    for start, stop in ((0, 2), (2, 4)):
        _land(f, f"{scratch}/src", 4, start, stop)
        SD.start_delay_stream(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    measured = flights.fact(spark, odd_tables).filter("icao_origem is not null and partida_real is not null and atraso_partida_min is not null")
    hour = F.date_trunc("hour", F.col("partida_real").cast("timestamp")).cast("timestamp_ntz")
    # A flight is in the windows that start in its hour and the two before.
    starts = F.explode(F.transform(F.array(*[F.lit(n) for n in range(3)]), lambda n: hour - F.make_dt_interval(hours=n)))
    want = R.delay_summary(measured.withColumn("inicio", starts), ["icao_origem", "inicio"])
    want = want.select("icao_origem", "inicio", "voos", R._mean_delay(), R._pct_late())
    _same(SD.read_delays(spark, f"{scratch}/sink"), want, want.columns)


def test_correction_stream_whichever_side_comes_first(spark, scratch):
    def row(number, load, left, status="REALIZADO", planned="2025-02-01 08:00:00"):
        return (None, number, "0", "N", "SBGR", "SBSP", planned, left, "null", None, status, "N/A", "f.csv", f"2025-03-0{load} 00:00:00")

    def land(rows, side, name):
        names = [c for c in FL.BRONZE_COLUMNS]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)).withColumn("_ingerido_em", F.col("_ingerido_em").cast("timestamp"))
        df.write.parquet(f"{scratch}/{side}/{name}")

    def run():
        SX.start_correction_stream(spark, f"{scratch}/first", f"{scratch}/later", f"{scratch}/sink", f"{scratch}/ck").awaitTermination()

    at8, at9 = "2025-02-01 08:10:00", "2025-02-01 09:00:00"
    land([row("1", 2, at9), row("1", 2, at9), row("2", 2, at8)], "later", "a")
    land([row("4", 1, at8)], "first", "a")
    run()
    land([row("1", 1, at8), row("1", 1, at8), row("2", 1, at8), row("3", 1, at8, planned="null")], "first", "b")
    land([row("4", 2, None, "CANCELADO"), row("4", 1, at9), row("3", 2, at9, planned="null")], "later", "b")
    run()
    got = SX.read_corrections(spark, f"{scratch}/sink").collect()
    assert sorted((r.numero_voo, r.situacao_depois, r.partida_real_antes.hour, r.partida_real_depois and r.partida_real_depois.hour) for r in got) == [
        ("1", "REALIZADO", 8, 9), ("4", "CANCELADO", 8, None)
    ]


def test_candle_stream_restart_and_late_old_snapshot(spark, sf_tables, scratch):
    q = read_table(spark, sf_tables, "quote_lines")
    newest_first = F.col("_ingested_date") == q.agg(F.max("_ingested_date")).scalar()
    src, state, ck = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ck"
    # Newer snapshots arrive before the older ones.
    q.filter(newest_first).write.mode("overwrite").parquet(f"{src}/a")
    SC.start_candle_stream(spark, src, state, ck).awaitTermination()
    q.filter(~newest_first).write.mode("overwrite").parquet(f"{src}/b")
    SC.start_candle_stream(spark, src, state, ck, max_files_per_trigger=1).awaitTermination()
    got = SC.read_candles(spark, state)
    want = quotes.candle_refresh(spark, sf_tables)
    _same(got, want, SC.CANDLE_OUTPUT)


def test_a_later_batch_reads_only_the_deciding_lines(spark, sf_tables, scratch):
    q = read_table(spark, sf_tables, "quote_lines").filter("year is not null")
    year = q.agg(F.max("year")).first()[0]
    lines = q.filter(F.col("year") == year)
    # Every line arrives three times, from files of different names.
    for batch in range(3):
        SC.merge_lines(lines.withColumn("_source_file", F.concat("_source_file", F.lit(f"-{batch}"))), scratch, [year], batch)
    kept = SC._kept_lines(spark, scratch, [year], 3)
    assert kept.count() <= lines.select("content").distinct().count()
    assert all("version=2" in path for path in kept.inputFiles())


def test_more_lines_make_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(SC, "TASK_LINES", 50, raising=False)
    combine = "spark.sql.adaptive.coalescePartitions.enabled"
    settings = [combine, "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    before = {k: spark.conf.get(k) for k in settings}
    spark.conf.set(combine, "false")
    try:
        for batch in range(2):
            lines = [(record(ticker=f"T{batch}N{n}", volume=100), f"COTAHIST_A2024.TXT-{batch}", n) for n in range(1000)]
            spark.createDataFrame(lines, "content string, _source_file string, line_no bigint").selectExpr(
                "content", "timestamp'2025-01-02 00:00:00' _ingested_at", "_source_file", "'run' _dag_run_id", "2024 year",
                "'2025-01-02_00-00-00' _ingested_date", "line_no",
            ).write.parquet(f"{scratch}/src/{batch}")
            SC.start_candle_stream(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ck").awaitTermination()
    finally:
        spark.conf.set(combine, before[combine])
    # A task writes one file of a year's kept lines.
    kept = SC._kept_lines(spark, f"{scratch}/state", [2024], 2)
    sizes = [r["count"] for r in kept.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 100
    assert SC.read_daily_candles(spark, f"{scratch}/state").count() == 2000
    assert {k: spark.conf.get(k) for k in settings} == before
