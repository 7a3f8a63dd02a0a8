"""Regression trees: binned rows, MLlib's trainer and its tuning.

A tree sees of a feature only which bin it lies in, so flights whose features
share all bins go the same way.  They are summed up first: MLlib then grows the
tree from one row per combination of bins, weighted by its flights.  The sum of
squares within a combination is the same for every split, so the best splits
and the leaves' means are those of single flights.  The number of combinations
grows far slower than the number of flights.

Cross-validation uses a precomputed fold column, so folds are keyed and
reproducible.  A tree grown to a lesser depth is the top of the deeper one, so
each fold is fitted once, to the greatest depth.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.session import shared_dir

VECTOR = "_features_vec"
# Split points are chosen from about this many rows; MLlib itself takes 10,000.
SPLIT_ROWS = 100_000
# More bins than any feature has, so that MLlib splits between all of them.
EVERY_BIN = 1024
# MLlib keeps its rows in memory and each task reads its share again for every level; a row takes about 120 bytes.
ROWS_PER_TASK = 500_000


def with_vector(df: DataFrame, features: str) -> DataFrame:
    """Add the MLlib vector form of an ``array<double>`` column."""
    return df.withColumn(VECTOR, array_to_vector(features))


def split_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Where a feature may be split, by MLlib's rule.

    That is between all neighbouring values or, if there are more than
    ``max_bins``, so that about equally many rows lie between two splits.
    """
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(found) <= max_bins:
        return middles
    upto = np.cumsum(counts)
    stride = len(values) / max_bins
    points, target = [], stride
    for i, middle in enumerate(middles):
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            points.append(middle)
            target += stride
    return np.array(points)


def _bins(splits: Sequence[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A value equal to a split lies below it; bins count from 1.
            bins = [pa.array((np.searchsorted(s, batch.column(i).to_numpy()) + 1).astype(np.int32)) for i, s in enumerate(splits)]
            yield pa.record_batch([*bins, *batch.columns[len(splits) :]], [*(f"bin{i}" for i in range(len(splits))), "label", "held_out"])

    return run


def binned(rows: DataFrame, splits: Sequence[np.ndarray]) -> DataFrame:
    """One row per combination of bins, apart for held-out rows: ``n``, mean and sum of squares about it.

    ``rows`` has features, label and held_out.  The bins come as the vector that MLlib reads.
    """
    names = [f"bin{i}" for i in range(len(splits))]
    schema = "".join(f"{name} int, " for name in names) + "label double, held_out boolean"
    values = [F.col("features")[i].alias(f"value{i}") for i in range(len(splits))]
    needed = rows.select(*values, F.col("label").cast("double").alias("label"), "held_out")
    grouped = needed.mapInArrow(_bins(splits), schema).groupBy(*names, "held_out")
    cells = grouped.agg(
        F.count("*").cast("double").alias("n"), F.avg("label").alias("mean"), (F.var_pop("label") * F.count("*")).alias("squares")
    )
    return cells.select("held_out", "n", "mean", "squares", F.array(*[F.col(c).cast("double") for c in names]).alias("bins"))


def stored_cells(cells: DataFrame, path: str) -> DataFrame:
    """Summed-up rows read back from a new folder, with their bins as the vector that MLlib asks for in each pass."""
    return _stored(with_vector(cells, "bins").drop("bins"), path)


def in_shares(cells: DataFrame) -> DataFrame:
    """The same rows in tasks of about ``ROWS_PER_TASK`` at most, however many there are."""
    shares = -(-cells.count() // ROWS_PER_TASK)
    return cells.repartition(shares, VECTOR) if shares > cells.rdd.getNumPartitions() else cells


def fit_bins(cells: DataFrame, max_depth: int) -> DecisionTreeRegressionModel:
    """A tree over the bins of ``stored_cells``: variance impurity, at least one row per leaf; a leaf predicts its mean."""
    regressor = DecisionTreeRegressor(
        featuresCol=VECTOR,
        labelCol="mean",
        weightCol="n",
        predictionCol="prediction",
        maxDepth=max_depth,
        maxBins=EVERY_BIN,
        minInstancesPerNode=1,
        impurity="variance",
        seed=0,
    )
    return regressor.fit(in_shares(cells))


def on_features(model: DecisionTreeRegressionModel, splits: Sequence[np.ndarray], max_bins: int, path: str) -> DecisionTreeRegressionModel:
    """The tree over bins as one over the features themselves; both are saved below ``path``, a new folder."""
    spark = SparkSession.active()
    model.set(model.maxBins, max_bins)
    model.write().save(f"{path}/bins")
    points = F.array(*[F.array(*[F.lit(float(x)) for x in s]).cast("array<double>") for s in splits])
    at = F.floor(F.col("split.leftCategoriesOrThreshold")[0]).cast("int") - 1
    threshold = F.array(F.get(F.get(points, F.col("split.featureIndex")), at))
    split = F.when(F.col("leftChild") < 0, F.col("split")).otherwise(F.col("split").withField("leftCategoriesOrThreshold", threshold))
    spark.read.parquet(f"{path}/bins/data").withColumn("split", split).write.parquet(f"{path}/features/data")
    spark.read.text(f"{path}/bins/metadata").coalesce(1).write.text(f"{path}/features/metadata")
    return DecisionTreeRegressionModel.load(f"{path}/features")


def split_sample(rows: DataFrame, n: int) -> DataFrame:
    """The rows that splits are chosen from: all, or about ``SPLIT_ROWS`` of them."""
    return rows if n <= SPLIT_ROWS else rows.sample(SPLIT_ROWS / n, seed=0)


def all_splits(features: np.ndarray, max_bins: int) -> list[np.ndarray]:
    return [split_points(column, max_bins) for column in features.T]


def fit_tree(df: DataFrame, features: str, label: str, max_depth: int, max_bins: int) -> DecisionTreeRegressionModel:
    """A tree fitted on all rows; only its split points come from a sample, as MLlib's do."""
    rows = df.select(F.col(features).alias("features"), F.col(label).alias("label"), F.lit(False).alias("held_out"))
    sample = np.array([r.features for r in split_sample(rows.select("features"), rows.count()).collect()])
    return _fit(rows, all_splits(sample, max_bins), max_depth, max_bins)


def _fit(rows: DataFrame, splits: Sequence[np.ndarray], max_depth: int, max_bins: int) -> DecisionTreeRegressionModel:
    path = f"{shared_dir(rows.sparkSession)}/tree-{uuid.uuid4().hex}"
    return on_features(fit_bins(stored_cells(binned(rows, splits), f"{path}/cells"), max_depth), splits, max_bins, path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def predict(model: DecisionTreeRegressionModel, df: DataFrame, features: str) -> DataFrame:
    """Append ``prediction``; the vector column is dropped again."""
    return model.transform(with_vector(df, features)).drop(VECTOR)


@dataclass
class TreeSearch:
    depths: list[int]
    max_bins: int
    mean_r2: list[float]
    best: int
    model: DecisionTreeRegressionModel

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, int(d), int(self.max_bins), float(self.mean_r2[i]), i == self.best)
            for i, d in enumerate(self.depths)
        ]
        return spark.createDataFrame(
            rows, "candidate int, max_depth int, max_bins int, mean_r2 double, best boolean"
        )


def predictions_by_depth(model: DecisionTreeRegressionModel, depths: Sequence[int], path: str) -> DataFrame:
    """What the tree predicts for each of its leaves when cut off at each depth: ``leaf`` and ``predictions``.

    Saves the model to ``path``, a new folder, and reads its nodes from there;
    a tree of depth 15 has less than 2**16.  Leaves are numbered from left to right.
    """
    spark = SparkSession.active()
    model.write().save(path)
    nodes = {r.id: r for r in spark.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild").collect()}
    rows, waiting = [], [(0, ())]
    while waiting:
        place, above = waiting.pop()
        node = nodes[place]
        seen = (*above, node.prediction)
        if node.leftChild < 0:
            rows.append((float(len(rows)), [seen[min(d, len(seen) - 1)] for d in depths]))
        else:
            waiting += [(node.rightChild, seen), (node.leftChild, seen)]
    return spark.createDataFrame(rows, "leaf double, predictions array<double>")


def cross_validate_tree(
    train: DataFrame,
    features: str,
    label: str,
    fold_col: str,
    depths: Sequence[int],
    max_bins: int,
    folds: int,
) -> TreeSearch:
    """Mean held-out R2 per depth; the winner (ties: lower candidate) is
    refitted on all training rows.

    The rows are written to shared storage first, and each fit reads them once.
    """
    out = f"{shared_dir(train.sparkSession)}/tree-search-{uuid.uuid4().hex}"
    needed = train.select(F.col(features).alias("features"), F.col(label).alias("label"), F.col(fold_col).alias("fold"))
    rows = _stored(needed, f"{out}/rows")
    totals = {r.fold: r for r in rows.groupBy("fold").agg(F.count("*").alias("n"), (F.var_pop("label") * F.count("label")).alias("sst")).collect()}
    n = sum(r.n for r in totals.values())
    for k in range(folds):
        for part, name in ((n - totals[k].n if k in totals else n, "training"), (k in totals, "validation")):
            if not part:
                raise ValueError(f"The {name} data at fold {k} is empty.")
    sample = split_sample(rows.select("features", "fold"), n).collect()
    values, fold = np.array([r.features for r in sample]), np.array([r.fold for r in sample])
    scores = np.zeros((folds, len(depths)))
    for k in range(folds):
        splits = all_splits(values[fold != k], max_bins)
        cells = stored_cells(binned(rows.withColumn("held_out", F.col("fold") == k), splits), f"{out}/cells-{k}")
        model = fit_bins(cells.where("NOT held_out"), max(depths)).setLeafCol("leaf")
        cut = predictions_by_depth(model, depths, f"{out}/fold-{k}")
        found = model.transform(cells.where("held_out")).join(F.broadcast(cut), "leaf")
        errors = [F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("predictions")[i]) ** 2) for i in range(len(depths))]
        with np.errstate(invalid="ignore", divide="ignore"):
            scores[k] = 1 - np.array(found.agg(*errors).first()) / np.float64(totals[k].sst)
    means = [float(v) for v in scores.mean(0)]
    best = 0
    for i, s in enumerate(means):
        if s > means[best]:
            best = i
    model = _fit(rows.withColumn("held_out", F.lit(False)), all_splits(values, max_bins), depths[best], max_bins)
    return TreeSearch(list(depths), max_bins, means, best, model)
