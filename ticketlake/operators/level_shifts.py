"""Lasting changes of level in monthly counts, as the cheapest division into steady stretches."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What one more stretch has to save, in squared logarithms of daily counts times days.
CUT_COST = 6.0


def best_stretches(x: np.ndarray, weights: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """Where stretches of ``x`` begin in the division with the least total cost.

    The cost is the weighted squared distance of all values from their stretch's mean, plus ``cut_cost`` for
    each cut. Every division is considered: the best one up to a point extends a best one up to an earlier point.
    """
    x = x - np.average(x, weights=weights)
    w, s, q = (np.concatenate([[0.0], np.cumsum(v)]) for v in (weights, weights * x, weights * x * x))
    cost, begins = np.full(len(x) + 1, -cut_cost), np.zeros(len(x) + 1, dtype=int)
    for end in range(1, len(x) + 1):
        totals = cost[:end] + cut_cost + (q[end] - q[:end]) - (s[end] - s[:end]) ** 2 / (w[end] - w[:end])
        begins[end] = np.argmin(totals)
        cost[end] = totals[begins[end]]
    cuts, end = [], len(x)
    while end > 0:
        end = int(begins[end])
        cuts.append(end)
    return cuts[::-1]


def monthly_levels(counts: pd.DataFrame) -> pd.DataFrame:
    """The steady stretches of one series: ``counts`` has ``borough``, ``month`` ('YYYY-MM', each once), ``requests``,
    and in every row the ``first_day`` and ``last_day`` of the history.

    Months without requests in a row form one block, however long: cutting inside equal values never pays.
    """
    counts = counts.sort_values("month")
    months = counts["month"].to_numpy(dtype="datetime64[M]")
    first, after = np.datetime64(counts["first_day"].iloc[0], "D"), np.datetime64(counts["last_day"].iloc[0], "D") + 1
    last_month = (after - 1).astype("datetime64[M]")
    blocks = np.unique(np.concatenate([[first.astype("datetime64[M]")], months, months + 1]))
    blocks = blocks[blocks <= last_month]
    ends = np.append(blocks[1:], last_month + 1)
    days = (np.minimum(ends.astype("datetime64[D]"), after) - np.maximum(blocks.astype("datetime64[D]"), first)).astype(float)
    requests = np.zeros(len(blocks), dtype=np.int64)
    requests[np.searchsorted(blocks, months)] = counts["requests"]

    begins = best_stretches(np.log1p(requests / days), days)
    total = np.add.reduceat(requests, begins)
    rate = total / np.add.reduceat(days, begins)
    change = [None] + [now / was if was else None for was, now in zip(rate, rate[1:])]
    to_month = np.append(blocks[begins[1:]], last_month + 1) - 1
    return pd.DataFrame(
        {
            "borough": counts["borough"].iloc[0],
            "from_month": blocks[begins].astype(str),
            "to_month": to_month.astype(str),
            "requests": total,
            "requests_per_day": rate,
            "change": pd.array(change, dtype="Float64"),
        }
    )
