"""A delay model that follows the delivered files without reading the history again.

Scaler, correlations and ridge model depend on the flights only through counts,
sums and sums of products.  These are whole numbers, kept once for every file
and delivery, so they add up exactly: a new file adds its row, and a file sent
again counts with its latest delivery only.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast import functions as fn
from delaycast.layout import FEATURES, LABEL
from delaycast.operators import cleaning, encoding
from delaycast.operators.joins import lookup_join
from delaycast.operators.linear import LinearModel
from delaycast.operators.scaling import ScaleFactors
from delaycast.operators.stats import Moments
from delaycast.plans import modeling
from delaycast.plans.ingest import read_deliveries
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir, table_path
from delaycast.sources import delivered
from delaycast.sources.history import read_history

VALUES = [*FEATURES, LABEL]
PAIRS = [(i, j) for i in range(len(VALUES)) for j in range(i, len(VALUES))]
SUMS = ["clean", *[f"s{i}" for i in range(len(VALUES))], *[f"p{i}_{j}" for i, j in PAIRS]]
VERSION = ["source_file", "delivery_id"]
SCHEMA = "source_file string, delivery_id long, flights long, " + ", ".join(f"{c} long" for c in SUMS)
RIDGE_PENALTY = 0.001


def file_sums(flights: DataFrame) -> DataFrame:
    """One row per file and delivery: its flights, and the sums over its clean ones."""
    clean = cleaning.complete_condition(flights) & modeling.in_range()
    derived = {"TotalDepDelay": fn.total_departure_delay(), "DepTimePeriod": encoding.departure_period("CRSDepTime")}
    x = [F.when(clean, derived.get(c, F.col(c)).cast("long")) for c in VALUES]
    sums = [F.count_if(clean), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in PAIRS]]
    named = [F.coalesce(s, F.lit(0)).alias(c) for c, s in zip(SUMS, sums)]
    return flights.groupBy(*VERSION).agg(F.count("*").alias("flights"), *named)


def _delivered_sums(files: DataFrame, lines: DataFrame, missing: DataFrame) -> DataFrame:
    """Sums of the given sources (``source_file``, ``delivery_id``); only their deliveries' lines are read."""
    ids = missing.select("delivery_id").distinct().checkpoint(eager=True)
    files, lines = (lookup_join(df, ids, "delivery_id", "left_semi") for df in (files, lines))
    sources = delivered.source_table(files, lines)
    sums = file_sums(delivered.flight_rows(delivered.classify_lines(lines, sources.where("chosen"))))
    return missing.join(sums, VERSION, "left").fillna(0, ["flights", *SUMS])


def update_file_sums(spark: SparkSession, data_dir: str, store: ArtifactStore) -> DataFrame:
    """Bring the kept sums up to date and return those that count now.

    Of files whose sums are known, only names are read.  A delivered file
    replaces the history's file of that name unless it has no flights.
    """
    path = store.latest("file_sums")
    known = spark.read.schema(SCHEMA).parquet(path) if path else spark.createDataFrame([], SCHEMA)
    deliveries = read_deliveries(spark, data_dir)
    sources = delivered.choose_sources(delivered.csv_sources(deliveries.files, deliveries.lines)).where("chosen")
    chosen = sources.select(F.col("base_name").alias("source_file"), "delivery_id").checkpoint(eager=True)

    history = read_history(spark, table_path(data_dir, "ontime_rows"))
    names = history.select("source_file").distinct()
    new_names = names.join(known.where("delivery_id IS NULL"), "source_file", "left_anti").checkpoint(eager=True)
    new_sources = chosen.join(known, VERSION, "left_anti").checkpoint(eager=True)
    added = []
    if not new_names.isEmpty():
        new_history = lookup_join(history, new_names, "source_file", "left_semi")
        added.append(file_sums(new_history.withColumn("delivery_id", F.lit(None).cast("long"))))
    if not new_sources.isEmpty():
        added.append(_delivered_sums(deliveries.files, deliveries.lines, new_sources))
    if added:
        for part in added:
            known = known.unionByName(part.select(*known.columns))
        known = spark.read.schema(SCHEMA).parquet(store.save("file_sums", lambda p: known.write.parquet(p)))
    sent = known.join(chosen, VERSION).where("flights > 0").select(*known.columns)
    return known.where("delivery_id IS NULL").join(sent, "source_file", "left_anti").unionByName(sent)


def total_moments(sums: DataFrame) -> Moments:
    """Moments of features and label over all files; whole numbers until the last division."""
    row = sums.agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in SUMS]).first()
    total = {c: int(row[c] or 0) for c in SUMS}
    n, k = total["clean"], len(VALUES)
    if not n:
        return Moments.empty(k)
    cov = np.zeros((k, k))
    for i, j in PAIRS:
        cov[i, j] = cov[j, i] = (n * total[f"p{i}_{j}"] - total[f"s{i}"] * total[f"s{j}"]) / (n * n)
    return Moments(n, np.array([total[f"s{i}"] / n for i in range(k)]), cov)


def update_delay_model_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler, correlations with the delay and ridge model over all merged flights, from sums kept per file."""
    store = ArtifactStore(spark, dataset_dir(spark, data_dir, "file_model"))
    m = total_moments(update_file_sums(spark, data_dir, store))
    n, d = int(m.n), len(FEATURES)
    stds = [math.sqrt(v * n / (n - 1)) if n > 1 else None for v in np.diag(m.cov)]
    scale = np.array([s or 0.0 for s in stds[:d]] + [1.0])
    scale = np.divide(1, scale, out=np.zeros(d + 1), where=scale > 0)
    model = LinearModel.fit(Moments(m.n, m.mean * scale, m.cov * np.outer(scale, scale)), FEATURES, RIDGE_PENALTY, 0.0)
    means = [float(x) if n else None for x in m.mean]
    factors = ScaleFactors(list(FEATURES), means[:d], stds[:d])

    def save(path: str) -> None:
        factors.save(spark, f"{path}/scaler")
        model.save(spark, f"{path}/model")

    store.save("ridge", save)
    spread = np.sqrt(np.diag(m.cov))
    rows = [("intercept", n, means[d], stds[d], None, float(model.intercept))]
    for i, name in enumerate(FEATURES):
        varies = spread[i] > 0 and spread[d] > 0
        corr = float(m.cov[i, d] / (spread[i] * spread[d])) if varies else None
        rows.append((name, n, means[i], stds[i], corr, model.coefficients[i]))
    report = spark.createDataFrame(rows, "term string, flights long, mean double, stddev double, label_corr double, value double")
    return write_table(report, f"{new_run_dir(spark, data_dir, 'file_model_report')}/report")
