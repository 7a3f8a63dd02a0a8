"""Checks on the delay models: would they hold over time, at the hub, with other
features or another label, and for the files that have just arrived?
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.layout import CATEGORY_COLUMNS, DISTANCE_BUCKETS, FEATURES, KEYS, LABEL, PCA_COMPONENTS
from delaycast.operators import cleaning, encoding, linear, stats, tree
from delaycast.operators.joins import lookup_join
from delaycast.operators.pca import FittedPCA
from delaycast.operators.scaling import ScaleFactors
from delaycast.plans import modeling
from delaycast.plans.ingest import ingest, read_deliveries
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir, table_path
from delaycast.sources.history import read_history

# Known before departure, so that a departure delay can be forecast from them.
SCHEDULE_FEATURES = ("Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance", "DepTimePeriod")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, "ontime_rows"))


def walk_forward_monthly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the ridge model in each month, fitted on all earlier months only.

    One scan sums the moments of each month; a month's model comes from the
    moments of those before it, so no month is read again.
    """
    history = _history(spark, data_dir).withColumn("year_month", F.col("Year") * 100 + F.col("Month"))
    flights = cleaning.clean_flights(history, [*KEYS, "year_month"])
    flights = flights.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime"))
    months = linear.grouped_moments(flights, [F.col(c) for c in FEATURES], F.col(LABEL), F.col("year_month"))
    rows, earlier = [], stats.Moments.empty(len(FEATURES) + 1)
    for month in sorted(months):
        now = months[month]
        if earlier.n:
            intercept, weights = linear.solve_elastic_net(earlier, 0.001, 0.0)
            quality = linear.r2_rmse_from_moments(now, intercept, weights)
            rows.append((month // 100, month % 100, int(earlier.n), int(now.n), *quality))
        earlier = earlier.combine(now)
    return spark.createDataFrame(
        rows, "Year int, Month int, training_flights bigint, flights bigint, r2 double, rmse double"
    )


def numeric_columns(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keys and chosen columns of the encoded flight table; only the encoders they need are fitted."""
    cleaned = cleaning.clean_flights(history)
    flights = modeling.with_calendar(cleaned)
    indexed = [c for c in CATEGORY_COLUMNS if f"{c}_index" in columns]
    if indexed:
        index = encoding.FrequencyIndex(encoding.fit_frequency_index(cleaned, indexed))
        flights = index.apply(flights, indexed, unseen="error")
    if "Distance_coded" in columns:
        flights = flights.withColumn("Distance_coded", encoding.code_by_cuts("Distance", exact_cuts(cleaned, "Distance")))
    return flights.select(*KEYS, *columns)


def exact_cuts(df: DataFrame, column: str, buckets: int = DISTANCE_BUCKETS) -> list[float]:
    """Distinct exact quantiles: the lowest value with at least j/buckets of the rows at or below it.

    Rows are counted by value first, so the ordered window sees distinct values only.
    """
    counts = df.groupBy(F.col(column).alias("value")).count()
    running = F.sum("count").over(Window.orderBy("value"))
    ranked = counts.select("value", running.alias("upto"), F.sum("count").over(Window.partitionBy()).alias("n"))
    reached = [F.min(F.when(F.col("upto") * buckets >= F.col("n") * j, F.col("value"))) for j in range(1, buckets)]
    return sorted({float(v) for v in ranked.agg(*reached).first() if v is not None})


def check_names(label: str, features: Sequence[str]) -> list[str]:
    """Label and features, if they are distinct numeric columns of the encoded table."""
    names = [label, *features]
    unknown = [c for c in names if c not in modeling.CORRELATION_COLUMNS]
    if unknown or len(set(names)) < len(names) or not features:
        raise ValueError(f"label and features must be distinct numeric flight columns, not {names}")
    return names


def tune_chosen_label_model(
    spark: SparkSession, data_dir: str, label: str = "DepDelay", features: Sequence[str] = SCHEDULE_FEATURES
) -> DataFrame:
    """Predictions of the tuned linear model for any label and features of the encoded table.

    The defaults forecast the departure delay from the schedule.  Unknown or
    repeated names, and a label among the features, are errors.
    """
    names = check_names(label, features)
    flights = modeling.with_split(numeric_columns(_history(spark, data_dir), names))
    store = ArtifactStore(spark, dataset_dir(spark, data_dir, "models"))
    entries = [F.col(c) for c in features]
    tuned = modeling.tune_linear(spark, flights, entries, list(features), store, f"linear_{label}", label)
    write_table(tuned.holdout, f"{new_run_dir(spark, data_dir, 'tune_chosen_label')}/holdout_quality")
    return tuned.predictions.withColumn(label, F.col(label).cast("double")).withColumnRenamed(label, "label")


def compare_models_for_chosen_label(
    spark: SparkSession, data_dir: str, label: str = "DepDelay", features: Sequence[str] = SCHEDULE_FEATURES
) -> DataFrame:
    """Predictions of a linear model, a tree and a component model, all tuned for one chosen label.

    The three share one holdout.  They are saved as one unit with their label,
    features, scaler and principal axes; their parameters and errors are written.
    """
    names = check_names(label, features)
    out = new_run_dir(spark, data_dir, "compare_chosen_label")
    chosen = numeric_columns(_history(spark, data_dir), names).withColumn(label, F.col(label).cast("double"))
    factors = ScaleFactors.fit(chosen, features)
    flights = write_table(modeling.with_split(chosen), f"{out}/flights")
    flights = flights.withColumn("features_scaled", factors.scale_columns(features))
    pca = FittedPCA.fit(flights, "features_scaled", min(PCA_COMPONENTS, len(features)))
    entries = [F.col(c) for c in features]
    scores = pca.scores([F.col("features_scaled")[i] for i in range(len(features))])
    axes = modeling.PCA_COLUMNS[: len(scores)]
    lr, lr_pca = modeling.linear_searches(flights, [(entries, list(features)), (scores, axes)], label)
    dt = modeling.tree_search(flights.where("NOT is_test").select("features_scaled", label, "fold"), label)
    for search in (lr, lr_pca):
        search.model.params["label"] = label

    models = modeling.SavedModels(factors, pca, lr.model, dt.model, lr_pca.model)
    ArtifactStore(spark, dataset_dir(spark, data_dir, "models")).save(f"models_{label}", lambda p: models.save(spark, p))
    predicted = tree.predict(dt.model, flights, "features_scaled").select(
        *KEYS,
        "is_test",
        F.col(label).alias("label"),
        lr.model.predict(entries).alias("lr_prediction"),
        F.col("prediction").alias("dt_prediction"),
        lr_pca.model.predict(scores).alias("lr_pca_prediction"),
    )
    quality = stats.regression_quality(predicted.where("is_test"), "label", "dt_prediction").first()
    rows = [
        ("lr", lr.model.params["reg_param"], lr.model.params["elastic_net"], None, None, *lr.holdout),
        ("dt", None, None, dt.depths[dt.best], dt.max_bins, quality.r2, quality.rmse),
        ("lr_pca", lr_pca.model.params["reg_param"], lr_pca.model.params["elastic_net"], None, None, *lr_pca.holdout),
    ]
    write_table(spark.createDataFrame(rows, modeling.REPORT_SCHEMA), f"{out}/report")
    return predicted


def select_delay_features(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """The numeric columns that together best explain arrival delay, added one at a time.

    The correlations of all columns, found in one go, give the R2 of every
    least-squares fit; candidates within 1e-9 of the best are tied, and the
    first column wins.
    """
    columns = modeling.CORRELATION_COLUMNS
    found = stats.correlation_matrix(numeric_columns(_history(spark, data_dir), columns), columns).collect()
    corr = {(r.col_a, r.col_b): r.corr or 0.0 for r in found}
    varies = {r.col_a for r in found if r.col_a != r.col_b and r.corr is not None}
    rows, chosen = [], []
    for step in range(1, steps + 1 if LABEL in varies else 1):
        scores = {}
        for candidate in (c for c in columns if c != LABEL and c not in chosen):
            used = [c for c in (*chosen, candidate) if c in varies]
            between = np.array([[corr[a, b] for b in used] for a in used]).reshape(len(used), len(used))
            to_label = np.array([corr[c, LABEL] for c in used])
            scores[candidate] = float(to_label @ np.linalg.pinv(between, rcond=1e-9, hermitian=True) @ to_label)
        best = max(scores.values())
        chosen.append(next(c for c in scores if scores[c] >= best - 1e-9))
        rows.append((step, chosen[-1], scores[chosen[-1]]))
    return spark.createDataFrame(rows, "step int, feature string, r2 double")


def busiest_airport(flights: DataFrame) -> str | None:
    """The airport at which most flights start or end; of equals, the first code."""
    ends = flights.select(F.explode(F.array_distinct(F.array("Origin", "Dest"))).alias("airport"))
    first = ends.groupBy("airport").count().orderBy(F.desc("count"), "airport").first()
    return first["airport"] if first else None


def holdout_error_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the three tuned models on flights touching the busiest airport, and on all others."""
    flights = modeling.with_split(modeling.model_flights(spark, data_dir))
    hub = F.lit(busiest_airport(flights)).cast("string")
    flights = modeling.project(flights, FittedPCA.fit(flights, "features_scaled", PCA_COMPONENTS))
    test = flights.where("is_test").withColumn("touches_hub", (F.col("Origin") == hub) | (F.col("Dest") == hub))
    scores = [F.col(c) for c in modeling.PCA_COLUMNS]
    lr = modeling.linear_search(flights, modeling.scaled_entries(), FEATURES).model
    lr_pca = modeling.linear_search(flights, scores, modeling.PCA_COLUMNS).model
    dt = modeling.tree_search(flights.where("NOT is_test").select("features_scaled", LABEL, "fold")).model
    predicted = tree.predict(dt, test, "features_scaled").select(
        "touches_hub",
        LABEL,
        F.explode(
            F.create_map(
                F.lit("lr"), lr.predict(modeling.scaled_entries()),
                F.lit("dt"), F.col("prediction"),
                F.lit("lr_pca"), lr_pca.predict(scores),
            )
        ).alias("model", "predicted"),
    )
    quality = stats.regression_quality(predicted, LABEL, "predicted", group_by=["model", "touches_hub"])
    return quality.select("model", "touches_hub", hub.alias("hub"), "flights", "r2", "rmse")


def value_counts(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How many flights have each value of each model feature."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES]))
    featured = flights.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime"))
    return featured.select(*by, each.alias("at")).groupBy(*by, "at.feature", "at.value").agg(F.count("*").alias("flights"))


def feature_drift(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Shift of each file's features against the history, from ``value_counts`` of both.

    ``ks`` is the largest gap between the two cumulative shares.  It occurs at a
    value of the file or just below one, so only those are looked at.
    """
    feature = Window.partitionBy("feature")
    upto = feature.orderBy("value")
    seen = delivered.select("feature", "value").distinct().withColumn("flights", F.lit(0).cast("long"))
    known = history.unionByName(seen).groupBy("feature", "value").agg(F.sum("flights").alias("past"))
    known = known.withColumns({"n": F.sum("past").over(feature), "at": F.sum("past").over(upto)})
    known = known.withColumn("mean", F.try_divide(F.sum(F.col("value") * F.col("past")).over(feature), "n"))
    squares = F.sum(F.col("past") * (F.col("value") - F.col("mean")) ** 2).over(feature)
    past = known.select(
        "feature",
        "value",
        "mean",
        F.when(F.col("n") > 1, F.sqrt(F.try_divide(squares, F.col("n") - 1))).alias("deviation"),
        F.try_divide("at", "n").alias("share_at"),
        F.try_divide(F.col("at") - F.col("past"), "n").alias("share_below"),
    )
    file = Window.partitionBy("source_file", "feature")
    shares = delivered.withColumns({"n": F.sum("flights").over(file), "at": F.sum("flights").over(file.orderBy("value"))})
    gap = F.greatest(
        F.abs(F.col("at") / F.col("n") - F.col("share_at")),
        F.abs((F.col("at") - F.col("flights")) / F.col("n") - F.col("share_below")),
    )
    joined = lookup_join(shares, past, ["feature", "value"]).withColumn("gap", gap)
    mean = F.sum(F.col("value") * F.col("flights")) / F.sum("flights")
    return joined.groupBy("source_file", "feature").agg(
        F.sum("flights").alias("flights"),
        F.try_divide(mean - F.first("mean"), F.first("deviation")).alias("mean_shift"),
        F.max("gap").alias("ks"),
    )


def delivered_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each delivered file's model features lie from those of the flight history."""
    out = new_run_dir(spark, data_dir, "drift")
    flights = modeling.scorable(ingest(read_deliveries(spark, data_dir), f"{out}/ingest").flights)[0]
    history = write_table(value_counts(cleaning.clean_flights(_history(spark, data_dir))), f"{out}/history_values")
    return feature_drift(history, write_table(value_counts(flights, ["source_file"]), f"{out}/file_values"))
