"""Order-insensitive comparison of query results from Spark and from SQL.

Rows are normalised to hashable tuples (arrays as tuples, maps as sorted
pairs, floats rounded, timestamps in UTC) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(x, tuple) and len(x) == 2 for x in value) and not hasattr(value, "_fields"):
            return tuple(sorted((normalise(k), normalise(v)) for k, v in value))
        return tuple(normalise(x) for x in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(normalise(x) for x in value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def difference(left_rows, right_rows, limit: int = 5) -> str:
    """'' when equal, else a short report of rows only on either side."""
    a, b = multiset(left_rows), multiset(right_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; "
        f"{sum((a - b).values())} only left, e.g. {only_a}; "
        f"{sum((b - a).values())} only right, e.g. {only_b}"
    )
