"""Ranges hold nine delays in ten and follow the stated order statistic."""

from collections import defaultdict

import pytest

from delaycast.operators import stats
from delaycast.plans import delay_ranges, history_queries, modeling


def test_ranks_are_exact(spark):
    values = [("a", k * 0.37 % 5) for k in range(2000)] + [("b", 1.0)] * 7 + [("c", -3.5), ("c", 2e6)]
    frame = spark.createDataFrame(values, "part string, value double")
    ranks = {"a": 1801, "b": 7, "c": 2}
    found = stats.ranked_values(frame, spark.createDataFrame(list(ranks.items()), "part string, rank long")).collect()
    assert {r.part: r.value for r in found} == {p: sorted(v for q, v in values if q == p)[k - 1] for p, k in ranks.items()}


def test_ranges_hold_nine_in_ten(spark, mid_dir):
    rows = delay_ranges.predict_delay_ranges(spark, mid_dir).collect()
    past = [r for r in rows if r.role != "new"]
    assert len(past) == history_queries.complete_case_filter(spark, mid_dir).count()
    assert len(rows) - len(past) == modeling.score_flight_files(spark, mid_dir).count()
    errors = defaultdict(list)
    for r in past:
        if r.role == "calibrate":
            errors[r.UniqueCarrier].append(abs(r.ArrDelay - r.prediction))
            errors[None].append(errors[r.UniqueCarrier][-1])
    widths = {c: sorted(e)[-(-9 * (len(e) + 1) // 10) - 1] for c, e in errors.items() if c is None or len(e) >= 100}
    assert 1 < len(widths) < len(errors)
    for r in rows:
        width = widths.get(r.UniqueCarrier, widths[None])
        assert (r.lower, r.upper) == pytest.approx((r.prediction - width, r.prediction + width))
    test = [r.lower <= r.ArrDelay <= r.upper for r in past if r.role == "test"]
    assert abs(sum(test) / len(test) - 0.9) < 0.02 + 3 / len(test) ** 0.5
