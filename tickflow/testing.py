"""Helpers for checking job results against SQL statements of the expected result and brute-force versions.

Results are compared as multisets of rows.  Timestamps are compared as UTC
epoch microseconds, dates as the epoch microseconds of their midnight, and
floating-point values within a relative tolerance (NaN equals NaN, and is
never equal to null).
"""

from __future__ import annotations

import datetime
import decimal
import math

_EPOCH = datetime.datetime(1970, 1, 1)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        delta = v - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, datetime.date):
        return (v - _EPOCH.date()).days * 86_400 * 1_000_000
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def normalize(rows) -> list[tuple]:
    """Rows with comparable values: times as epoch microseconds, decimals as floats, NaN as a marker."""
    return [tuple(_norm_value(v) for v in row) for row in rows]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    return a == b


def diff_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two row collections compared as multisets, floats within tolerance."""
    a = sorted(normalize(actual), key=_key)
    e = sorted(normalize(expected), key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for ra, re_ in zip(a, e):
        if len(problems) > 5:
            break
        if len(ra) != len(re_) or not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
    return problems
