"""Row-set comparison with float tolerance, for checking queries against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _coarse(row):
    """Row with floats dropped, used to pair rows before the tolerant check."""
    return tuple(None if isinstance(v, float) else v for v in row)


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(got, expected, rel=1e-6, abs_tol=1e-6) -> tuple[bool, str]:
    """True when the two row multisets match, floats within tolerance."""
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} vs {len(expected)}"
    if Counter(map(_coarse, got)) != Counter(map(_coarse, expected)):
        diff = Counter(map(_coarse, got)) - Counter(map(_coarse, expected))
        back = Counter(map(_coarse, expected)) - Counter(map(_coarse, got))
        return False, f"non-float values differ: {list(diff)[:2]} vs {list(back)[:2]}"
    buckets: dict = {}
    for r in expected:
        buckets.setdefault(_coarse(r), []).append(r)
    for r in got:
        cands = buckets[_coarse(r)]
        for i, e in enumerate(cands):
            if all(close(x, y, rel, abs_tol) for x, y in zip(r, e)):
                cands.pop(i)
                break
        else:
            return False, f"no close match for {r}; candidates {cands[:2]}"
    return True, ""
