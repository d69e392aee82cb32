"""Row-set comparison that tolerates float rounding and ignores row order."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected):
    g, e = normalised(got), normalised(expected)
    if g != e:
        only_g = [r for r in g if r not in e][:5]
        only_e = [r for r in e if r not in g][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only got: {only_g}; only expected: {only_e}")
