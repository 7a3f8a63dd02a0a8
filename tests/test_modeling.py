"""Model jobs against NumPy brute force and their stated laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.layout import FEATURES, LINEAR_ELASTIC_NET_PARAMS, LINEAR_REG_PARAMS, TREE_MAX_DEPTHS
from delaycast.operators import linear, stats, tree
from delaycast.plans import modeling


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return modeling.prepared_flights(spark, small_dir)


@pytest.fixture(scope="module")
def xy(prepared):
    rows = prepared.select("features_scaled", "ArrDelay").collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)


def _terms(table):
    return {r["term"]: r["value"] for r in table.collect()}


def test_scaled_features_have_unit_sample_deviation(xy):
    x, _ = xy
    assert np.std(x, axis=0, ddof=1) == pytest.approx(np.ones(5), rel=1e-9)


def test_ridge_matches_closed_form(spark, small_dir, xy):
    x, y = xy
    C = np.cov(x.T, bias=True)
    c = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(5)])
    beta = np.linalg.solve(C + 0.001 / y.std() * np.diag(np.diag(C)), c)
    got = _terms(modeling.ridge_all_features(spark, small_dir))
    assert [got[f] for f in FEATURES] == pytest.approx(beta, rel=1e-7, abs=1e-9)
    assert got["intercept"] == pytest.approx(y.mean() - x.mean(0) @ beta, rel=1e-9)


def test_elastic_net_is_optimal(spark, small_dir, xy):
    x, y = xy
    got = _terms(modeling.elastic_net_fit(spark, small_dir))
    b, beta = got["intercept"], np.array([got[f] for f in FEATURES])
    s, sy, lam, alpha, n = x.std(0), y.std(), 0.1, 0.5, len(y)

    def objective(b0, w):
        r = y - b0 - x @ w
        return r @ r / (2 * n) + lam * (alpha * np.sum(s * np.abs(w)) + (1 - alpha) / (2 * sy) * np.sum(s**2 * w**2))

    base = objective(b, beta)
    rng = np.random.default_rng(0)
    for _ in range(500):
        step = rng.normal(scale=1e-3, size=6)
        assert objective(b + step[0], beta + step[1:]) >= base - 1e-12


def test_pca_matches_eigendecomposition(spark, small_dir, xy):
    x, _ = xy
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    loadings = {(r["component"], r["feature"]): r["loading"] for r in modeling.pca_loadings(spark, small_dir).collect()}
    got = np.array([[loadings[(i, f)] for i in range(5)] for f in FEATURES])
    assert got.T @ got == pytest.approx(np.eye(5), abs=1e-9)
    for i in range(5):
        assert abs(got[:, i] @ vecs[:, i]) == pytest.approx(1.0, abs=1e-8)
        assert got[np.argmax(np.abs(got[:, i])), i] > 0
    shares = [r["variance_share"] for r in modeling.pca_variance_shares(spark, small_dir).orderBy("component").collect()]
    assert shares == pytest.approx(vals / vals.sum(), rel=1e-8)


def test_pca_scores_are_uncorrelated(spark, small_dir, xy):
    x, _ = xy
    scores = np.array([r[2:7] for r in modeling.pca_projection(spark, small_dir).collect()], float)
    cov = np.cov(scores.T)
    assert cov - np.diag(np.diag(cov)) == pytest.approx(np.zeros((5, 5)), abs=1e-8)
    assert (scores**2).sum() == pytest.approx((x**2).sum(), rel=1e-9)


def test_holdout_share_and_stability(spark, small_dir, prepared):
    split = modeling.holdout_split(spark, small_dir)
    n = split.count()
    test = split.where("is_test").count()
    assert abs(test / n - 0.1) <= 0.01 + 3 / np.sqrt(n)
    again = modeling.with_split(prepared.repartition(7)).select("source_file", "line_no", "is_test")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, split.collect()))


def test_tuned_linear_predictions_equal_a_refit_on_training_rows(spark, small_dir, prepared):
    preds = modeling.tune_linear_delay_model(spark, small_dir)
    first = preds.first()
    reg, alpha = first["reg_param"], first["elastic_net"]
    assert (reg, alpha) in [(r, a) for r in LINEAR_REG_PARAMS for a in LINEAR_ELASTIC_NET_PARAMS]
    train = modeling.with_split(prepared).where(~F.col("is_test")).select("features_scaled", "ArrDelay").collect()
    x = np.array([r[0] for r in train])
    y = np.array([r[1] for r in train], float)
    z = np.column_stack([x, y])
    b, beta = linear.solve_elastic_net(linear.Moments(len(y), z.mean(0), np.cov(z.T, bias=True)), reg, alpha)
    joined = preds.join(prepared.select("source_file", "line_no", "features_scaled").dropDuplicates(["source_file", "line_no"]), ["source_file", "line_no"])
    for r in joined.collect():
        assert r["prediction"] == pytest.approx(b + np.array(r["features_scaled"]) @ beta, rel=1e-4, abs=1e-4)


def test_cross_validation_marks_one_winner(spark, small_dir):
    table = modeling.cross_validate_linear(spark, small_dir).orderBy("candidate").collect()
    assert len(table) == 9 and sum(r["best"] for r in table) == 1
    best = max(range(9), key=lambda i: (table[i]["mean_r2"], -i))
    assert table[best]["best"]


def test_tree_predictions_obey_leaf_laws(spark, small_dir, prepared):
    preds = modeling.tune_tree_delay_model(spark, small_dir)
    depth = preds.first()["max_depth"]
    assert depth in TREE_MAX_DEPTHS
    train = modeling.with_split(prepared).where(~F.col("is_test"))
    lo, hi = train.agg(F.min("ArrDelay"), F.max("ArrDelay")).first()
    p = [r["prediction"] for r in preds.collect()]
    assert lo <= min(p) and max(p) <= hi
    assert len(set(p)) <= 2**depth


def test_tree_cross_validation_equals_separate_fits(spark, small_dir):
    first = modeling.cross_validate_tree(spark, small_dir).orderBy("candidate").first()
    train = modeling.with_split(modeling.model_flights(spark, small_dir)).where(~F.col("is_test"))
    scores = []
    for k in range(3):
        model = tree.fit_tree(
            train.where(F.col("fold") != k), "features_scaled", "ArrDelay", first["max_depth"], first["max_bins"]
        )
        held = tree.predict(model, train.where(F.col("fold") == k), "features_scaled")
        scores.append(stats.regression_quality(held, "ArrDelay", "prediction").first()["r2"])
    assert first["mean_r2"] == pytest.approx(np.mean(scores), abs=1e-6)


def test_fitted_tree_predicts_the_mean_label_of_each_leaf(spark, small_dir):
    leaves = modeling.regression_tree_fit(spark, small_dir).groupBy("prediction").agg(F.avg("ArrDelay").alias("mean"))
    rows = leaves.collect()
    assert 1 < len(rows) <= 2**15
    assert [r["prediction"] for r in rows] == pytest.approx([r["mean"] for r in rows], abs=1e-6)


def test_tuned_component_model_equals_a_refit_on_training_scores(spark, small_dir):
    keys = ["source_file", "line_no"]
    preds = modeling.tune_pca_delay_model(spark, small_dir)
    scores = modeling.with_split(modeling.pca_projection(spark, small_dir))
    z = np.array([r[:] for r in scores.where(~F.col("is_test")).select(*modeling.PCA_COLUMNS, "ArrDelay").collect()], float)
    first = preds.first()
    moments = linear.Moments(len(z), z.mean(0), np.cov(z.T, bias=True))
    b, beta = linear.solve_elastic_net(moments, first["reg_param"], first["elastic_net"])
    rows = preds.join(scores.select(*keys, *modeling.PCA_COLUMNS).dropDuplicates(keys), keys).collect()
    assert len(rows) == scores.count()
    want = [b + np.array([r[c] for c in modeling.PCA_COLUMNS]) @ beta for r in rows]
    assert [r["prediction"] for r in rows] == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_model_input_equals_the_prepared_table(spark, small_dir, prepared):
    got = modeling.select_features_and_label(spark, small_dir)
    want = prepared.select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_train_compare_and_reload(spark, mid_dir):
    report, bundle = modeling.train_and_compare(spark, mid_dir)
    rows = {r["model"]: r for r in report.collect()}
    assert set(rows) == {"lr", "dt", "lr_pca"}
    assert rows["lr"]["r2"] > 0.8 and rows["lr_pca"]["r2"] > 0.8
    assert rows["dt"]["max_depth"] in TREE_MAX_DEPTHS and rows["dt"]["max_bins"] == 32
    saved = modeling.SavedModels.load(spark, bundle)
    again = modeling.SavedModels.load(spark, bundle)
    assert saved.lr.coefficients == again.lr.coefficients
    flights = spark.read.parquet(f"{mid_dir}/ontime_rows.parquet").limit(200)
    ready, _ = modeling.scorable(flights.withColumn("delivery_id", F.lit(1).cast("bigint")))
    for name in modeling.MODEL_NAMES:
        a = sorted(map(tuple, modeling.score(saved, ready, name).collect()), key=str)
        b = sorted(map(tuple, modeling.score(again, ready, name).collect()), key=str)
        assert a == b


def test_unknown_model_name_fails_before_reading(spark):
    with pytest.raises(ValueError):
        modeling.score_deliveries(spark, "/nonexistent-folder", "gbt")


def test_prepare_can_reuse_the_saved_scaler(spark, small_dir, prepared):
    again = modeling.prepared_flights(spark, small_dir, reuse=True)
    a = sorted((r[0], r[1], tuple(r[2])) for r in prepared.select("source_file", "line_no", "features_scaled").collect())
    b = sorted((r[0], r[1], tuple(r[2])) for r in again.select("source_file", "line_no", "features_scaled").collect())
    assert a == b


def test_embedding_projection(spark, small_dir):
    out = modeling.embedding_pca_projection(spark, small_dir).collect()
    share = out[0]["share"]
    assert len(share) == 8 and all(share[i] >= share[i + 1] for i in range(7)) and sum(share) <= 1 + 1e-9
    assert all(len(r["pca"]) == 8 for r in out)


def _fista_elastic_net(x, y, lam, alpha, iterations=20000):
    """Brute-force elastic net by proximal gradient on standardized features."""
    s, sy = x.std(0), y.std()
    live = s > 0
    xt = (x[:, live] - x[:, live].mean(0)) / s[live]
    yt = y - y.mean()
    n = len(y)
    gram = xt.T @ xt / n + lam * (1 - alpha) / sy * np.eye(xt.shape[1])
    corr = xt.T @ yt / n
    step = 1.0 / np.linalg.eigvalsh(gram).max()
    g = np.zeros(xt.shape[1])
    z, t = g.copy(), 1.0
    for _ in range(iterations):
        grad = gram @ z - corr
        w = z - step * grad
        new = np.sign(w) * np.maximum(np.abs(w) - step * lam * alpha, 0.0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = new + (t - 1) / t_next * (new - g)
        g, t = new, t_next
    beta = np.zeros(x.shape[1])
    beta[live] = g / s[live]
    return y.mean() - x.mean(0) @ beta, beta


def test_cross_validated_r2_matches_brute_force(spark, small_dir, prepared):
    rows = modeling.with_split(prepared).select("features_scaled", "ArrDelay", "is_test", "fold").collect()
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows], float)
    test = np.array([r[2] for r in rows])
    fold = np.array([r[3] for r in rows])
    table = modeling.cross_validate_linear(spark, small_dir).orderBy("candidate").collect()
    for r in table:
        scores = []
        for f in range(3):
            train = ~test & (fold != f)
            held = ~test & (fold == f)
            b, beta = _fista_elastic_net(x[train], y[train], r["reg_param"], r["elastic_net"])
            resid = y[held] - b - x[held] @ beta
            scores.append(1 - (resid @ resid) / ((y[held] - y[held].mean()) ** 2).sum())
        assert r["mean_r2"] == pytest.approx(np.mean(scores), abs=1e-7)
