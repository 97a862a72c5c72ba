"""Plan shape: filters reach the scan, lookups are broadcast, no Python UDF
runs in the SQL jobs, and projections are pruned."""

from stratum.plans import flights, governance, quotes


def _formatted(df):
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_trade_filter_is_pushed_to_the_scan(spark, sf_tables):
    text = _formatted(quotes.quote_silver_load(spark, sf_tables))
    assert "StringStartsWith(content,01)" in text


def test_registry_lookups_are_broadcast(spark, sf_tables):
    text = _formatted(flights.flight_wide_table(spark, sf_tables))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_no_python_udf_in_reports(spark, sf_tables):
    for df in (flights.delay_by_airport(spark, sf_tables), governance.numeric_summary(spark, sf_tables), quotes.candle_refresh(spark, sf_tables)):
        text = _formatted(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_read_only_needed_columns(spark, sf_tables):
    text = _formatted(governance.sentinel_profile(spark, sf_tables))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "partida_real" in read_schema and "icao_empresa" not in read_schema


def test_report_filters_on_delays_stay_above_the_dedupe(spark, sf_tables):
    text = _formatted(flights.recovery_by_carrier(spark, sf_tables))
    filters = [line for line in text.splitlines() if line.lstrip().startswith("Condition") and "RLIKE" in line]
    # The only parsing is in the projection feeding the dedupe; no filter
    # repeats it.
    assert not filters


def test_a_chart_reads_one_ticker_below_the_dedupe(spark, sf_tables):
    text = _formatted(quotes.candle_range(spark, sf_tables, ticker="PETR4"))
    # Only below the dedupe does a condition see the raw line.
    assert any("PETR4" in line and "content" in line for line in text.splitlines() if line.startswith("Condition"))


def test_odd_lot_share_dedupes_quotes_once(spark, sf_tables):
    text = _formatted(quotes.odd_lot_share(spark, sf_tables))
    assert text.split("\n\n")[0].count("hashpartitioning") <= 1 and "SortMergeJoin" not in text
