"""Choosing among models by successive halving.

All candidates are fitted on a small sample; the better ones go on to a
sample several times as large, until one is fitted on all rows.  The search
then costs about as much as two full fits, however many candidates there are.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def successive_halving(candidates: list[str], n_rows: int, fit: Callable[[str, int], tuple[float, Any]], least_rows: int = 20_000,
                       factor: int = 4, parallelism: int = 3) -> dict[str, tuple[float, Any, int]]:
    """Each candidate's last result: its error, what ``fit`` returned with it, and the number of rows it was fitted on.

    ``fit(candidate, rows)`` fits on that many rows and returns the
    validation error first.  Of each round the better 1/``factor`` go on,
    with ``factor`` times the rows.  No sample is smaller than
    ``least_rows``, so small tables are used whole from the start.  The
    candidate with the lowest error of all has always been fitted on all
    rows; at equal errors the first name counts as better.
    """
    results: dict[str, tuple[float, Any, int]] = {}

    def fit_all(names: list[str], rows: int) -> None:
        with ThreadPoolExecutor(parallelism) as pool:
            for name, found in zip(names, pool.map(lambda name: fit(name, rows), names)):
                results[name] = (*found, rows)

    def ranked(names: list[str]) -> list[str]:
        return sorted(names, key=lambda name: (results[name][0], name))

    left, share = list(candidates), 1
    while share < len(candidates):
        share *= factor
    rows = min(n_rows, max(n_rows // share, least_rows))
    fit_all(left, rows)
    while rows < n_rows:
        left, rows = ranked(left)[: -(-len(left) // factor)], min(n_rows, rows * factor)
        fit_all(left, rows)
    while results[best := ranked(candidates)[0]][2] < n_rows:  # one that dropped out on a sample may still lead
        fit_all([best], n_rows)
    return results
