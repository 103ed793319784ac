import datetime as dt

UTC = dt.timezone.utc


def plain(x):
    """Rows and structs as tuples, naive datetimes as UTC, for comparison with brute-force values."""
    if x is None:
        return None
    if hasattr(x, "asDict"):
        return tuple(plain(v) for v in x)
    if isinstance(x, list):
        return [plain(v) for v in x]
    if isinstance(x, dt.datetime) and x.tzinfo is None:
        return x.replace(tzinfo=UTC)
    return x
