"""Successive halving with made-up errors in place of models."""

from __future__ import annotations

from farebox.ml.halving import successive_halving


def search(errors, n_rows=160_000, **options):
    """``errors``: candidate -> function of the number of rows."""
    fits = []

    def fit(name, rows):
        fits.append((name, rows))
        return errors[name](rows), f"{name} on {rows}"

    return successive_halving(list(errors), n_rows, fit, parallelism=1, **options), fits


def test_only_better_candidates_get_more_rows():
    results, fits = search({c: (lambda rows, k=k: k + 1 / rows) for k, c in enumerate("abcdef")}, least_rows=100)
    assert sum(rows for _, rows in fits) < 2 * 160_000
    assert results["a"] == (1 / 160_000, "a on 160000", 160_000)
    assert {c: results[c][2] for c in "bcdef"} == {"b": 40_000, "c": 10_000, "d": 10_000, "e": 10_000, "f": 10_000}


def test_the_best_is_always_fitted_on_all_rows():
    worse_with_more = {"a": lambda rows: 1.0 if rows < 160_000 else 9.0, "b": lambda rows: 2.0, "c": lambda rows: 3.0}
    results, _ = search(worse_with_more, least_rows=100)
    assert min(results, key=lambda c: results[c][0]) == "b" and results["b"][2] == 160_000


def test_small_tables_are_used_whole_and_ties_go_to_the_first_name():
    results, fits = search({"b": lambda rows: 1.0, "a": lambda rows: 1.0}, n_rows=500)
    assert sorted(fits) == [("a", 500), ("b", 500)] and results["a"][2] == 500
    assert search({"only": lambda rows: 0.0}, n_rows=0)[0]["only"][2] == 0
