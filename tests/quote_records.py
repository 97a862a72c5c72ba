"""Build fixed-width quote records for tests."""

FIELDS = {
    "type": (1, 2),
    "date": (3, 8),
    "ticker": (13, 12),
    "market": (25, 3),
    "open": (57, 13),
    "high": (70, 13),
    "low": (83, 13),
    "close": (109, 13),
    "volume": (171, 18),
}


def record(
    type="01", date="20240102", ticker="TEST3", market="010", open=1000, high=2000, low=500, close=1500, volume=None, width=245
):
    """A space-filled record with the given fields; amounts in integer cents."""
    line = [" "] * width
    values = {
        "type": type,
        "date": date,
        "ticker": ticker.ljust(12),
        "market": market,
        "open": None if open is None else str(open).zfill(13),
        "high": None if high is None else str(high).zfill(13),
        "low": None if low is None else str(low).zfill(13),
        "close": None if close is None else str(close).zfill(13),
        "volume": None if volume is None else str(volume).zfill(18),
    }
    for name, (start, length) in FIELDS.items():
        v = values[name]
        if v is None:
            continue
        line[start - 1 : start - 1 + length] = list(v[:length].ljust(length))
    return "".join(line)
