"""Column dependence and filled gaps against NumPy, row by row."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from delaycast.plans import dependence, history_queries, missing_values
from delaycast.sources.history import read_history


def test_dependence_equals_brute_force(spark, small_dir):
    rows = history_queries.complete_case_filter(spark, small_dir).drop("source_file", "line_no").toPandas()
    n = len(rows)
    classes = {}
    for c in rows.columns:
        values = rows[c].tolist()
        if not isinstance(values[0], str):
            ordered = sorted(values)
            cuts = {ordered[-(-n * j // 10) - 1] for j in range(1, 10)}
            values = [sum(cut <= v for cut in cuts) for v in values]
        classes[c] = values
    found = dependence.column_dependence(spark, small_dir).collect()
    assert len(found) == 120
    for r in found:
        a, b = classes[r.col_a], classes[r.col_b]
        assert list(rows.columns).index(r.col_a) < list(rows.columns).index(r.col_b)
        one, other = Counter(a), Counter(b)
        squares = sum(k * k / (one[x] * other[y]) for (x, y), k in Counter(zip(a, b)).items())
        excess = max(squares - 1 - (len(one) - 1) * (len(other) - 1) / (n - 1), 0)
        least = min(len(x) - 1 - (len(x) - 1) ** 2 / (n - 1) for x in (one, other))
        assert r.dependence == (None if least < 1e-9 else pytest.approx((excess / least) ** 0.5, abs=1e-6))


def _fill_by_rows(x):
    """Expectation-maximisation over all rows at once."""
    gaps = np.isnan(x)
    scale = np.nanstd(x, axis=0)
    x = (x - np.nanmean(x, axis=0)) / scale
    mean, cov = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(400):
        full, extra = np.where(gaps, 0, x), np.zeros_like(cov)
        for gap in {tuple(g) for g in gaps}:
            m = np.array(gap)
            here = (gaps == m).all(axis=1)
            if m.any():
                slope = cov[np.ix_(m, ~m)] @ np.linalg.inv(cov[np.ix_(~m, ~m)])
                full[np.ix_(here, m)] = mean[m] + (x[np.ix_(here, ~m)] - mean[~m]) @ slope.T
                extra[np.ix_(m, m)] += here.sum() * (cov[np.ix_(m, m)] - slope @ cov[np.ix_(~m, m)])
        mean = full.mean(axis=0)
        cov = (full - mean).T @ (full - mean) / len(x) + extra / len(x)
    return full, scale


def test_filled_values_are_the_most_likely_ones(spark, small_dir):
    columns = missing_values.FILLED_COLUMNS
    flights = read_history(spark, f"{small_dir}/ontime_rows.parquet").where("Cancelled = 0")
    before = flights.dropDuplicates(["source_file", "line_no"]).orderBy("source_file", "line_no").select("source_file", "line_no", *columns)
    after = missing_values.fill_missing(before, columns).toPandas().sort_values(["source_file", "line_no"])
    before = before.toPandas()
    x = before[columns].to_numpy(float)
    assert (after["filled"].to_numpy() == np.isnan(x).sum(axis=1)).all() and np.isnan(x).any()
    expected, scale = _fill_by_rows(x)
    found = (after[columns].to_numpy() - np.nanmean(x, axis=0)) / scale
    assert np.abs(found - expected).max() < 1e-3
    assert missing_values.fill_missing_flight_values(spark, small_dir).count() == flights.count()


def test_columns_without_values_and_empty_tables(spark):
    rows = [(1, None, 5), (2, None, None), (None, None, 7), (None, None, None), (3, None, 5)]
    filled = missing_values.fill_missing(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"]).collect()
    assert [r.b for r in filled] == [None] * 5
    assert all(r.a is not None and r.c is not None for r in filled)
    assert sorted(r.filled for r in filled) == [0, 0, 1, 1, 2]
    assert missing_values.fill_missing(spark.createDataFrame([], "a int, b int"), ["a", "b"]).count() == 0


@pytest.mark.parametrize("largest_table", [0, 1 << 22])
def test_pairs_of_classes_are_counted(monkeypatch, largest_table):
    monkeypatch.setattr(dependence, "LARGEST_TABLE", largest_table)
    classes = np.random.default_rng(3).integers(-3, 3, (200, 3))
    batch = pa.record_batch([pa.array(c) for c in classes.T.copy()], ["x", "y", "z"])
    found = {(r["i"], r["j"], r["a"], r["b"]): r["n"] for b in dependence._pair_counts(iter([batch])) for r in b.to_pylist()}
    assert found == Counter((i, j, int(r[i]), int(r[j])) for r in classes for i, j in ((0, 1), (0, 2), (1, 2)))
