"""Operators on small rows built here, with hand-computed expectations."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast import functions as fn
from delaycast.operators import cleaning, encoding, stats
from delaycast.operators.pca import FittedPCA
from delaycast.operators.scaling import ScaleFactors
from delaycast.operators import tree


def test_departure_period_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 399, 400, 1999, 2000, 2400, None]], "t int")
    got = [r[0] for r in df.select(encoding.departure_period("t")).collect()]
    assert got == [0.0, 0.0, 1.0, 4.0, 5.0, 5.0, None]


def test_out_of_range_value_stops_the_query(spark):
    df = spark.createDataFrame([(2401,)], "t int")
    with pytest.raises(Exception):
        df.select(encoding.departure_period("t")).collect()


def test_week_of_month_and_part_of_week(spark):
    days = spark.createDataFrame([(v,) for v in [1, 6, 7, 13, 14, 20, 21, 31]], "d int")
    assert [r[0] for r in days.select(encoding.week_of_month("d")).collect()] == [0, 0, 1, 1, 2, 2, 3, 3]
    week = spark.createDataFrame([(v,) for v in [1, 3, 4, 7]], "d int")
    out = week.select(encoding.part_of_week("d").alias("w")).select("w", fn.weekday_flag("w"))
    assert [tuple(r) for r in out.collect()] == [(0.0, 1), (0.0, 1), (1.0, 0), (1.0, 0)]


def test_route_key_and_total_delay(spark):
    df = spark.createDataFrame([("AB", "C", -3, None), ("A", "BC", 5, 7), (None, "X", None, 1)], "o string, d string, dep int, taxi int")
    out = df.select(fn.route_key("o", "d"), fn.total_departure_delay("dep", "taxi")).collect()
    assert [tuple(r) for r in out] == [("ABC", -3), ("ABC", 12), (None, None)]


def test_frequency_index_ties_by_binary_order(spark):
    values = ["z", "z", "z", "b", "b", "a", "a", "C"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["value"]: r["index"] for r in encoding.fit_frequency_index(df, ["v"]).collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0, "C": 3.0}


def test_ranking_spread_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(encoding, "_VALUES_PER_PARTITION", 7)
    rng = np.random.default_rng(1)
    values = [f"v{int(x)}" for x in rng.zipf(1.5, 2000) % 300]
    df = spark.createDataFrame([(v, v[::-1]) for v in values], "a string, b string")
    got = {(r["column_name"], r["value"]): r["index"] for r in encoding.fit_frequency_index(df, ["a", "b"]).collect()}
    for col, vals in [("a", values), ("b", [v[::-1] for v in values])]:
        counts = {}
        for v in vals:
            counts[v] = counts.get(v, 0) + 1
        order = sorted(counts, key=lambda v: (-counts[v], v.encode()))
        assert [got[(col, v)] for v in order] == [float(i) for i in range(len(order))]


def test_unseen_values_share_a_spare_index(spark):
    fit = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    index = encoding.FrequencyIndex(encoding.fit_frequency_index(fit, ["v"]))
    new = spark.createDataFrame([("a",), ("q",), ("r",), (None,)], "v string")
    got = [r["v_index"] for r in index.apply(new, ["v"], unseen="keep").orderBy(F.col("v").asc_nulls_last()).collect()]
    assert got == [0.0, 2.0, 2.0, None]


def test_quantile_cuts_merge_equal_values(spark):
    df = spark.createDataFrame([(1.0,)] * 9 + [(2.0,)] * 3, "x double")
    cuts = encoding.quantile_cuts(df, "x", 10)
    assert cuts == [1.0, 2.0]
    coded = [r[0] for r in df.select(encoding.code_by_cuts("x", cuts).alias("c")).distinct().orderBy("c").collect()]
    assert coded == [1.0, 2.0]


def test_quantile_cut_ranks_within_bound(spark):
    rng = np.random.default_rng(2)
    xs = rng.integers(0, 5000, 20000).astype(float)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    cuts = encoding.quantile_cuts(df, "x", 10, 0.001)
    srt = np.sort(xs)
    n = len(xs)
    for j, c in enumerate(cuts, start=1):
        lo, hi = np.searchsorted(srt, c, "left") + 1, np.searchsorted(srt, c, "right")
        target = j * n / 10
        assert lo - max(1, 0.001 * n) <= target <= hi + max(1, 0.001 * n)


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0, 7.0), (2.0, 3.0, 7.0), (6.0, 10.0, 7.0), (3.0, 1.0, 7.0)], "a double, b double, c double")
    factors = ScaleFactors.fit(df, ["a", "b", "c"])
    first = df.select(factors.scale_columns().alias("s")).first()["s"]
    assert first == pytest.approx([0.4629, 1.2946, 0.0], abs=1e-4)


def test_pca_two_features(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 3.0],), ([6.0, 10.0],), ([3.0, 1.0],)], "v array<double>")
    pca = FittedPCA.fit(df, "v", 2)
    assert list(pca.shares) == pytest.approx([0.8902, 0.1098], abs=1e-4)
    first = df.select(*pca.scores([F.col("v")[0], F.col("v")[1]])).first()
    assert [abs(v) for v in first] == pytest.approx([4.9757, 1.1146], abs=1e-4)
    for i in range(2):
        col = pca.axes[:, i]
        assert col[np.argmax(np.abs(col))] > 0


def test_correlation_with_a_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 7.0), (2.0, 3.0, 7.0), (6.0, 10.0, 7.0), (3.0, 1.0, 7.0)], "a double, b double, c double")
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "b")] == pytest.approx(0.679185, abs=1e-6) == corr[("b", "a")]
    assert corr[("a", "c")] is None and corr[("c", "c")] is None and corr[("a", "a")] == 1.0


def test_depth_one_tree(spark):
    df = spark.createDataFrame([([1.0], 0.0), ([2.0], 1.0), ([6.0], 10.0), ([7.0], 11.0)], "f array<double>, y double")
    model = tree.fit_tree(df, "f", "y", 1, 32)
    got = [r["prediction"] for r in tree.predict(model, df, "f").collect()]
    assert got == [0.5, 0.5, 10.5, 10.5]


def test_cleaning_edge_cases(spark):
    from delaycast.layout import HISTORY_SCHEMA

    base = {f.name: 1 for f in HISTORY_SCHEMA.fields}
    base.update(UniqueCarrier="C1", Origin="AAA", Dest="BBB", TailNum="N1", CancellationCode=None,
                source_file="f.csv", CarrierDelay=None, TaxiOut=None, DepDelay=-3, Cancelled=0)
    rows = []
    for i, change in enumerate([{}, {"Cancelled": 1}, {"Cancelled": None}, {"Distance": None}, {"CarrierDelay": 4}]):
        r = dict(base, line_no=i + 2, **change)
        rows.append(tuple(r[f.name] for f in HISTORY_SCHEMA.fields))
    cleaned = cleaning.clean_flights(spark.createDataFrame(rows, HISTORY_SCHEMA))
    got = sorted((r["line_no"], r["TaxiOut"], r["TotalDepDelay"]) for r in cleaned.collect())
    assert got == [(2, 0, -3), (6, 0, -3)]


def test_repeated_rows_compare_every_column(spark):
    df = spark.createDataFrame(
        [("f", 1, None, "x"), ("f", 1, None, "x"), ("f", 2, 5, "x"), ("f", 2, 5, "x "), ("f", 3, None, "y")],
        "source_file string, line_no int, a int, b string",
    )
    got = sorted(tuple(r) for r in cleaning.repeated_rows(df).collect())
    assert got == [("f", 1, 2)]


def test_regression_quality_undefined_for_constant_label(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "y double, p double")
    row = stats.regression_quality(df, "y", "p").first()
    assert row["r2"] is None and row["rmse"] == pytest.approx(np.sqrt(2.5))



def test_range_flags_one_row_per_offending_column(spark):
    from delaycast.plans.ingest import out_of_range

    df = spark.createDataFrame(
        [("f", 2, 2500, 32, 3), ("f", 3, None, 5, None), ("f", 4, 2400, 31, 7), ("f", 5, -5, 0, 8)],
        "source_file string, line_no int, CRSDepTime int, DayofMonth int, DayOfWeek int",
    )
    got = sorted(tuple(r) for r in out_of_range(df).collect())
    assert got == [
        ("f", 2, "CRSDepTime", 2500),
        ("f", 2, "DayofMonth", 32),
        ("f", 5, "CRSDepTime", -5),
        ("f", 5, "DayOfWeek", 8),
        ("f", 5, "DayofMonth", 0),
    ]


def test_upsert_is_idempotent(spark, small_dir):
    from delaycast.plans import ingest
    from delaycast.sources.history import read_history

    parsed = ingest.ingest(ingest.read_deliveries(spark, small_dir)).flights
    history = read_history(spark, f"{small_dir}/ontime_rows.parquet")
    once = ingest.merge_into_history(history, parsed)
    twice = ingest.merge_into_history(once.drop("delivery_id"), parsed)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, twice.collect()), key=key)
    untouched = history.join(parsed.select("source_file").distinct(), "source_file", "left_anti")
    assert untouched.count() == once.where("delivery_id IS NULL").count()


def test_numbers_followed_by_a_carriage_return_are_rejected(spark):
    from delaycast.functions.scalars import int_token, int_token_ok

    rows = spark.createDataFrame([("12",), ("-3",), ("12\r",), ("12\r\r",), ("12\n",)], "t string")
    found = rows.select(int_token_ok("t"), int_token("t")).collect()
    assert [tuple(r) for r in found] == [(True, 12), (True, -3), (False, None), (False, None), (False, None)]


def test_ranking_by_frequency_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(encoding, "_VALUES_PER_PARTITION", 500)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(20_000).selectExpr("'c' AS column_name", "cast(id AS string) AS value", "id % 7 AS flights")
        ranked = encoding.rank_by_frequency(values).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = sorted(ranked, key=lambda r: (-r["flights"], r["value"]))
    assert [r["index"] for r in expected] == list(range(20_000))


def test_correlation_reads_rows_once_and_keeps_none(spark, monkeypatch):
    values = np.random.default_rng(1).normal(1e6, 1.0, (500, 3))
    df = spark.createDataFrame(values.tolist(), "a double, b double, c double").repartition(3)
    monkeypatch.setattr(type(df), "persist", None)
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    expected = np.corrcoef(values.T)
    assert [corr[a, b] for a in "abc" for b in "abc"] == pytest.approx(list(expected.ravel()), abs=1e-9)


def test_a_deep_tree_cut_off_equals_shallower_trees(spark, tmp_path):
    points = np.random.default_rng(2).random((400, 3)).tolist()
    df = spark.createDataFrame([(p[:2], p[2]) for p in points], "f array<double>, y double").coalesce(1)
    deep = tree.fit_tree(df, "f", "y", 6, 32).setLeafCol("leaf")
    cut = tree.predictions_by_depth(deep, [1, 3, 6], f"{tmp_path}/tree")
    found = tree.predict(deep, df, "f").join(cut, "leaf").select("f", "predictions").collect()
    assert len(found) == 400
    for k, depth in enumerate((1, 3, 6)):
        alone = {tuple(r.f): r.prediction for r in tree.predict(tree.fit_tree(df, "f", "y", depth, 32), df, "f").collect()}
        assert [r.predictions[k] for r in found] == pytest.approx([alone[tuple(r.f)] for r in found])


def test_a_tree_over_bins_is_mllibs_own_and_reads_few_rows(spark):
    from pyspark.ml.regression import DecisionTreeRegressor

    # Made-up values: a feature with few values, one with many, one constant; labels that are whole numbers.
    draw = np.random.default_rng(5)
    few, many = draw.integers(0, 6, 4000), draw.integers(0, 900, 4000)
    labels = few * 3 + many // 50 + draw.integers(0, 40, 4000)
    rows = [([float(a), float(b) / 7, 1.0], float(y)) for a, b, y in zip(few, many, labels)]
    df = spark.createDataFrame(rows, "f array<double>, y double")
    plain = DecisionTreeRegressor(featuresCol=tree.VECTOR, labelCol="y", maxDepth=5, maxBins=32).fit(tree.with_vector(df, "f"))
    model = tree.fit_tree(df, "f", "y", 5, 32)
    expected = [r.prediction for r in tree.predict(plain, df, "f").collect()]
    assert [r.prediction for r in tree.predict(model, df, "f").collect()] == pytest.approx(expected)
    assert model.getMaxBins() == 32

    values = np.array([r[0] for r in rows])
    named = df.selectExpr("f AS features", "y AS label", "false AS held_out")
    cells = tree.binned(named, tree.all_splits(values, 32)).collect()
    assert len(cells) <= 6 * 32 and sum(c.n for c in cells) == 4000


def test_no_task_of_a_tree_fit_holds_more_rows_as_they_grow(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(7).random((3000, 3)).tolist()
    rows = spark.createDataFrame([(p[:2], p[2], False) for p in draw], "features array<double>, label double, held_out boolean")
    # Splits between all values, so that no two rows share their bins.
    splits = tree.all_splits(np.array(draw)[:, :2], 3000)
    cells = tree.stored_cells(tree.binned(rows.coalesce(1), splits), f"{tmp_path}/cells")
    monkeypatch.setattr(tree, "ROWS_PER_TASK", 100)
    sizes = tree.in_shares(cells).rdd.glom().map(len).collect()
    assert sum(sizes) == 3000 and max(sizes) <= 200


def test_line_parsing_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    from delaycast.layout import INT_COLUMNS, LAYOUT_NAMES
    from delaycast.sources import delivered

    # Lines made up for this test, some of them broken on purpose.
    good = ",".join("7" if name in INT_COLUMNS else "NA" for name in LAYOUT_NAMES)
    texts = [good + "\r", good.replace("7", "x", 1), good + ",7", good.replace("7", "", 1), good.replace("7", "99999999999", 1), None]
    lines = spark.createDataFrame(
        [(1, None, k + 2, text, "f.csv", True) for k, text in enumerate(texts)],
        "delivery_id long, member string, line_no int, line string, base_name string, header_ok boolean",
    )
    parsed = delivered.parsed_lines(delivered.classify(lines))
    found = {r.line_no: (r.reason, r.Month, r.Origin) for r in parsed.collect()}
    assert found == {2: (None, 7, None), 3: ("bad_number", 7, None), 4: ("field_count", 7, None), 5: (None, 7, None), 6: ("bad_number", 7, None)}
    capsys.readouterr()
    parsed.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
