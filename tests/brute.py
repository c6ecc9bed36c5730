"""Brute-force reference implementations used by the tests.

They follow the definitions literally (enumerate, scan, compare) and share
no code with the library.
"""

from __future__ import annotations


def positions(values):
    """(pos, prev_pos, run_start) for each 1-based position."""
    out = []
    last_seen = {}
    run_start = 1
    for j, v in enumerate(values, start=1):
        prev = last_seen.get(v, 0)
        run_start = max(run_start, prev + 1)
        out.append((j, prev, run_start))
        last_seen[v] = j
    return out


def all_distinct_slices(values):
    """Every (i, j) whose slice values[i..j] holds pairwise different values."""
    n = len(values)
    res = []
    for i in range(1, n + 1):
        seen = set()
        for j in range(i, n + 1):
            v = values[j - 1]
            if v in seen:
                break
            seen.add(v)
            res.append((i, j))
    return res
