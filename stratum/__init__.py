"""stratum: layered (bronze, silver, gold) data work on Apache Spark.

Two domains share one set of DataFrame operators:

* exchange quotes: fixed-width yearly files -> validated, typed, deduplicated
  quotes -> daily and monthly OHLCV candles, with candle reads for charts;
* flight operations: dirty CSV files -> typed mirror -> nine-rule data
  contract with a quarantine -> airport dimension, flight fact and wide table
  -> delay and punctuality reports, plus catalog and lineage reports.

Operators are pure ``DataFrame -> DataFrame`` functions under
``stratum.operators``; readers and writers live in ``stratum.sources``;
column-level helpers in ``stratum.functions``; runnable jobs that read a folder
of input tables live in ``stratum.plans``; continuous variants in
``stratum.streaming``.
"""

__version__ = "0.1.0"
