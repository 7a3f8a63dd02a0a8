"""What is known at departure, against a search of all flights one by one."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from delaycast.layout import HISTORY_SCHEMA
from delaycast.plans import departure_context as context
from delaycast.plans import history_queries, modeling
from delaycast.sources.history import read_history
from tests.test_modeling import _fista_elastic_net


def _minutes(hhmm):
    return hhmm // 100 * 60 + hhmm % 100


def _departure(r):
    try:
        day = datetime.date(r["Year"], r["Month"], r["DayofMonth"]).toordinal()
    except (TypeError, ValueError):
        return None
    return None if None in (r["CRSDepTime"], r["DepDelay"]) else day * 1440 + _minutes(r["CRSDepTime"]) + r["DepDelay"]


def _landing(r):
    start = _departure(r)
    if None in (start, r["ActualElapsedTime"], r["ArrTime"]):
        return None
    expected = start + r["ActualElapsedTime"]
    days = range(expected // 1440 - 2, expected // 1440 + 3)
    return min((d * 1440 + _minutes(r["ArrTime"]) % 1440 for d in days), key=lambda t: (abs(t - expected), t))


@pytest.fixture(scope="module", params=["small", "odd", "loops"])
def folder(request, spark, small_dir, tmp_path_factory):
    if request.param != "loops":
        return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")
    # Made up: one aircraft that keeps returning to the airport it left, at clock times that contradict its flight time.
    path = str(tmp_path_factory.mktemp("loops"))
    rows = spark.read.parquet(f"{small_dir}/ontime_rows.parquet").where("Cancelled = 0 AND Diverted = 0").limit(300)
    looped = rows.selectExpr(
        *[c for c in rows.columns if c not in ("TailNum", "Origin", "Dest", "Month", "Year", "DayofMonth", "ActualElapsedTime")],
        "'N1' AS TailNum", "'AAA' AS Origin", "'AAA' AS Dest", "2014 AS Year", "2 AS Month", "27 + line_no % 4 AS DayofMonth",
        "line_no % 7 AS ActualElapsedTime",
    )
    looped.union(looped.limit(20)).write.parquet(f"{path}/ontime_rows.parquet")
    return path


def test_inbound_legs_equal_brute_force(spark, folder):
    rows = [r.asDict() for r in read_history(spark, f"{folder}/ontime_rows.parquet").collect()]
    flights = {(r["source_file"], r["line_no"]): r for r in rows}
    legs = defaultdict(list)
    for key, r in flights.items():
        if r["Cancelled"] == 0 and r["Diverted"] == 0 and r["TailNum"] not in (None, "0", "000000", "UNKNOW"):
            if _landing(r) is not None and r["ArrDelay"] is not None:
                legs[r["TailNum"], r["Dest"]].append((_landing(r), key))
    found = context.inbound_aircraft_delay(spark, folder).collect()
    assert len(found) == history_queries.complete_case_filter(spark, folder).count()
    seen = 0
    for f in found:
        r = flights[f.source_file, f.line_no]
        start = _departure(r)
        usable = [x for x in legs[r["TailNum"], r["Origin"]] if start is not None and x[0] <= start and x[1] != (f.source_file, f.line_no)]
        expected = (None,) * 4
        if usable:
            landing, key = min(usable, key=lambda x: (-x[0], x[1]))
            expected = (*key, flights[key]["ArrDelay"], start - landing)
            seen += 1
        assert tuple(f)[2:] == expected
    assert seen


def test_recent_delays_equal_brute_force(spark, folder):
    rows = [r.asDict() for r in read_history(spark, f"{folder}/ontime_rows.parquet").collect()]
    flights = {(r["source_file"], r["line_no"]): r for r in rows}
    left = defaultdict(list)
    for r in flights.values():
        if r["Cancelled"] == 0 and _departure(r) is not None:
            left[r["Origin"]].append((_departure(r), r["DepDelay"]))
    for f in context.recent_origin_delay(spark, folder, hours=30).collect():
        r = flights[f.source_file, f.line_no]
        start = _departure(r)
        delays = [d for t, d in left[r["Origin"]] if start is not None and start - 1800 <= t < start]
        assert f.recent_flights == len(delays)
        assert f.mean_dep_delay == (pytest.approx(np.mean(delays)) if delays else None)


def test_recent_delays_of_copies_gaps_and_late_hours(spark, scratch):
    # Made up: flights from one airport around midnight, some of them repeated or with gaps.
    usual = {f.name: "AAA" if f.dataType.typeName() == "string" else 0 for f in HISTORY_SCHEMA} | {"Year": 2015, "Month": 3, "DayofMonth": 1}
    late, dropped = {"CRSDepTime": 2330, "DepDelay": 10}, {"ArrDelay": None}
    rows = [
        {"line_no": 1, **late},
        {"line_no": 1, **late},
        {"line_no": 1, **late, **dropped},
        {"line_no": 1, "CRSDepTime": 2330, "DepDelay": 13},
        {"line_no": 2, "CRSDepTime": 2300, "DepDelay": 40, **dropped},
        {"line_no": 3, **late, "Cancelled": 1},
        {"line_no": 4, **late, "DepDelay": None},
        {"line_no": 5, **late, "Origin": "BBB"},
        {"line_no": 6, **late, "Month": 2, "DayofMonth": 30},
        {"line_no": 7, **late, "Month": 2, "DayofMonth": 30},
        {"line_no": 8, "DayofMonth": 2, "CRSDepTime": 240},
        {"line_no": 9, "DayofMonth": 2, "CRSDepTime": 241},
        {"line_no": 10, "DayofMonth": 2, "CRSDepTime": 544},
    ]
    spark.createDataFrame([usual | r for r in rows], HISTORY_SCHEMA).write.parquet(f"{scratch}/ontime_rows.parquet")
    found = sorted((r.line_no, r.recent_flights, r.mean_dep_delay) for r in context.recent_origin_delay(spark, scratch).collect())
    first = [(1, 0, None), (1, 0, None), (1, 2, 25.0), (5, 0, None), (6, 0, None), (7, 0, None)]
    assert found == [*first, (8, 3, 21.0), (9, 2, 6.5), (10, 0, None)]


def test_codes_leave_out_the_flights_own_fold(spark, folder):
    cleaned = {(r.source_file, r.line_no): r for r in history_queries.complete_case_filter(spark, folder).collect()}
    rows = context.category_delay_codes(spark, folder).collect()
    assert len(rows) == history_queries.complete_case_filter(spark, folder).count()
    assert {r.fold for r in rows} == {None, 0, 1, 2}
    for fold in (None, 0, 1, 2):
        base = [cleaned[r.source_file, r.line_no] for r in rows if not r.is_test and (fold is None or r.fold != fold)]
        mean = np.mean([b.ArrDelay for b in base])
        for column in ("UniqueCarrier", "Origin", "Dest", "Route"):
            delays = defaultdict(list)
            for b in base:
                delays[b[column]].append(b.ArrDelay)
            for r in rows:
                if r.fold == fold:
                    own = delays[cleaned[r.source_file, r.line_no][column]]
                    assert r[f"{column}_code"] == pytest.approx((sum(own) + 20 * mean) / (len(own) + 20))


def test_context_model_is_the_elastic_net_of_its_features(spark, small_dir):
    rows = context.train_with_departure_context(spark, small_dir).collect()
    base = {(r.source_file, r.line_no): r.prediction for r in modeling.tune_linear_delay_model(spark, small_dir).collect()}
    assert len(rows) == history_queries.complete_case_filter(spark, small_dir).count()
    assert all(r.base_prediction == pytest.approx(base[r.source_file, r.line_no], abs=1e-6) for r in rows)
    train = [r for r in rows if not r.is_test]
    x, y = np.array([r.context_features for r in train]), np.array([r.ArrDelay for r in train], float)
    intercept, weights = _fista_elastic_net(x, y, rows[0].reg_param, rows[0].elastic_net)
    expected = intercept + np.array([r.context_features for r in rows]) @ weights
    assert np.abs(expected - [r.context_prediction for r in rows]).max() < 1e-3
