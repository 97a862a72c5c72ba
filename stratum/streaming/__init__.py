"""Continuous variants of the flight contract, punctuality counts and
candles, as Structured Streaming queries over append-only file sources.

Every query checkpoints its progress; sinks are written per micro-batch in a
way that replaying a batch after a restart rewrites the same output, so a
restart neither loses nor repeats rows.
"""
