"""The arrival-delay modelling workflow and its parts.

``prepare`` turns the history into the encoded, scaled model table;
``train_and_compare`` tunes a linear model, a regression tree and a linear
model on principal components over one shared holdout, saves the winners
with the scaler and PCA they need, and reports their quality;
``score_deliveries`` applies that saved state to newly delivered flights.

The linear searches run from one grouped aggregate of fold moments (see
``operators.linear``); the tree search uses MLlib's trainer.  Fitted state
is written below the shared folder and registered only once complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import (
    CATEGORY_COLUMNS,
    DISTANCE_BUCKETS,
    FEATURES,
    KEYS,
    LABEL,
    LINEAR_ELASTIC_NET_PARAMS,
    LINEAR_REG_PARAMS,
    NUM_FOLDS,
    PCA_COMPONENTS,
    QUANTILE_RELATIVE_ERROR,
    TEST_FRACTION,
    TREE_MAX_BINS,
    TREE_MAX_DEPTHS,
)
from delaycast import functions as fn
from delaycast.operators import cleaning, encoding, linear, splits, stats, tree
from delaycast.operators.pca import FittedPCA
from delaycast.operators.scaling import ScaleFactors, assemble
from delaycast.plans.ingest import ingest, read_deliveries
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir, table_path
from delaycast.sources.history import read_history

# Columns of the encoded numeric flight table, in order.
NUMERIC_COLUMNS = [
    "source_file",
    "line_no",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "DepTime",
    "CRSDepTime",
    "CRSArrTime",
    "CRSElapsedTime",
    "ArrDelay",
    "DepDelay",
    "Distance",
    "TaxiOut",
    "TotalDepDelay",
    "UniqueCarrier_index",
    "Origin_index",
    "Dest_index",
    "Route_index",
    "DepTimePeriod",
    "MonthWeek",
    "Weekend",
    "Distance_coded",
    "Week",
]
# The columns of the encoded table that enter the correlation matrix.
CORRELATION_COLUMNS = [c for c in NUMERIC_COLUMNS if c not in KEYS]
PCA_COLUMNS = [f"PCA_{i}" for i in range(PCA_COMPONENTS)]
LINEAR_GRID = [(r, a) for r in LINEAR_REG_PARAMS for a in LINEAR_ELASTIC_NET_PARAMS]
MODEL_NAMES = ["lr", "dt", "lr_pca"]


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the fixed buckets and the weekday flag."""
    return df.withColumns(
        {
            "DepTimePeriod": encoding.departure_period("CRSDepTime"),
            "MonthWeek": encoding.week_of_month("DayofMonth"),
            "Weekend": encoding.part_of_week("DayOfWeek"),
        }
    ).withColumn("Week", fn.weekday_flag("Weekend"))


def encode(cleaned: DataFrame, index: encoding.FrequencyIndex, cuts: list[float]) -> DataFrame:
    """The encoded numeric table of cleaned flights (``NUMERIC_COLUMNS``)."""
    featured = with_calendar(cleaned)
    indexed = index.apply(featured, CATEGORY_COLUMNS, unseen="error")
    coded = indexed.withColumn("Distance_coded", encoding.code_by_cuts("Distance", cuts))
    return coded.select(*NUMERIC_COLUMNS)


def encoded_flights(history: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Fit the category indexes (and, unless given, the distance deciles)
    on the cleaned history and encode it."""
    cleaned = cleaning.clean_flights(history)
    index = encoding.FrequencyIndex(encoding.fit_frequency_index(cleaned, CATEGORY_COLUMNS))
    if cuts is None:
        cuts = encoding.quantile_cuts(cleaned, "Distance")
    return encode(cleaned, index, cuts)


@dataclass
class HistoryStatistics:
    """Everything ``prepare`` fits by global aggregation, from one scan."""

    counts: list[tuple[str, int]]
    cuts: list[float]
    factors: ScaleFactors


def history_statistics(history: DataFrame) -> HistoryStatistics:
    """Stage counts, distance cut points and feature scale factors.

    All are global aggregates over one scan of the history: the counts over
    every row, the others over cleaned rows only (conditional aggregates,
    NULL elsewhere).  Partial aggregation keeps the shuffle to one row per
    task.
    """
    cleaned_cond = F.coalesce(cleaning.complete_condition(history), F.lit(False))
    operated = F.coalesce(F.col("Cancelled") == 0, F.lit(False))
    featured = {
        "DepTime": F.col("DepTime"),
        "CRSDepTime": F.col("CRSDepTime"),
        "CRSArrTime": F.col("CRSArrTime"),
        "TotalDepDelay": fn.total_departure_delay(),
        "DepTimePeriod": encoding.departure_period("CRSDepTime"),
    }
    probs = [j / DISTANCE_BUCKETS for j in range(1, DISTANCE_BUCKETS)]
    accuracy = int(round(1 / QUANTILE_RELATIVE_ERROR))
    aggs = [
        F.count(F.lit(1)).alias("input"),
        F.count_if(operated).alias("operated"),
        F.count_if(cleaned_cond).alias("complete"),
        F.percentile_approx(F.when(cleaned_cond, F.col("Distance").cast("double")), probs, accuracy).alias("cuts"),
    ]
    for i, name in enumerate(FEATURES):
        x = F.when(cleaned_cond, featured[name].cast("double"))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = history.agg(*aggs).first()
    counts = [(stage, int(row[stage])) for stage in ("input", "operated", "complete")]
    cuts = sorted(set(float(v) for v in row["cuts"])) if row["cuts"] else []
    factors = ScaleFactors(
        list(FEATURES), [row[f"m{i}"] for i in range(len(FEATURES))], [row[f"s{i}"] for i in range(len(FEATURES))]
    )
    return HistoryStatistics(counts, cuts, factors)


def scaled_features(factors: ScaleFactors) -> dict[str, Column]:
    return {"features": assemble(FEATURES), "features_scaled": factors.scale_columns(FEATURES)}


@dataclass
class Prepared:
    table: DataFrame
    factors: ScaleFactors
    counts: DataFrame


def prepare(
    spark: SparkSession,
    history: DataFrame,
    store: ArtifactStore,
    out_dir: str,
    reuse: bool = False,
) -> Prepared:
    """Clean, encode, assemble and scale the history; write the result.

    Writes the row counts before and after cleaning, fits the encoders on
    the cleaned rows, fits and saves the scaler (or, with ``reuse``, loads
    the newest saved one) and writes the prepared table.
    """
    fitted = history_statistics(history)
    counts = write_table(spark.createDataFrame(fitted.counts, "stage string, flights bigint"), f"{out_dir}/counts")
    encoded = encoded_flights(history, fitted.cuts)
    if reuse:
        path = store.latest("scaler")
        if path is None:
            raise FileNotFoundError("no saved scaler to reuse")
        factors = ScaleFactors.load(spark, path)
    else:
        factors = fitted.factors
        store.save("scaler", lambda p: factors.save(spark, p))
    table = write_table(encoded.withColumns(scaled_features(factors)), f"{out_dir}/prepared")
    return Prepared(table, factors, counts)


def model_store(spark: SparkSession, data_dir: str) -> ArtifactStore:
    return ArtifactStore(spark, dataset_dir(spark, data_dir, "models"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, "ontime_rows"))


def prepared_flights(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    out = new_run_dir(spark, data_dir, "prepare")
    return prepare(spark, _history(spark, data_dir), model_store(spark, data_dir), out, reuse).table


def scaled_entries(vector: str = "features_scaled") -> list[Column]:
    return [F.col(vector)[i] for i in range(len(FEATURES))]


def model_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, label, scaled features and the columns that reports group by.

    Nothing is indexed or written, so a job scans only the columns that it
    uses, once for each of its passes.
    """
    history = _history(spark, data_dir)
    factors = history_statistics(history).factors
    cleaned = cleaning.clean_flights(history)
    featured = cleaned.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime"))
    scaled = factors.scale_columns(FEATURES).alias("features_scaled")
    return featured.select(*KEYS, LABEL, "Month", "DepTimePeriod", "Origin", "Dest", "Route", scaled)


# ---------------------------------------------------------------- queries


def clean_numeric_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights with category indexes, buckets and distance deciles."""
    return encoded_flights(_history(spark, data_dir))


def prepare_flight_features(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """The encoded table with the raw and scaled five-feature vectors.

    With ``reuse`` the newest saved scaler is applied instead of a new one.
    """
    return prepared_flights(spark, data_dir, reuse)


def select_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: keys, scaled features and label."""
    return model_flights(spark, data_dir).select(*KEYS, "features_scaled", LABEL)


def numeric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix over the 21 columns of the encoded table."""
    return stats.correlation_matrix(encoded_flights(_history(spark, data_dir)), CORRELATION_COLUMNS)


def with_split(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add the shared holdout flag and the training fold."""
    return df.withColumns(
        {"is_test": splits.is_test(KEYS, test_fraction), "fold": splits.fold(KEYS, NUM_FOLDS)}
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 10% of prepared flights held out, keyed and reproducible."""
    cleaned = cleaning.clean_flights(_history(spark, data_dir))
    return cleaned.select(*KEYS, splits.is_test(KEYS, TEST_FRACTION).alias("is_test"))


# -------------------------------------------------------------------- PCA


def project(df: DataFrame, pca: FittedPCA, vector: str = "features_scaled") -> DataFrame:
    entries = [F.col(vector)[i] for i in range(pca.axes.shape[0])]
    return df.withColumns({name: s for name, s in zip(PCA_COLUMNS, pca.scores(entries))})


def fitted_flight_pca(spark: SparkSession, prepared: DataFrame, store: ArtifactStore) -> FittedPCA:
    """Fit the 5-component PCA, save it, and return the reloaded copy."""
    pca = FittedPCA.fit(prepared, "features_scaled", PCA_COMPONENTS)
    path = store.save("pca", pca.save)
    return FittedPCA.load(path)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred scores of each prepared flight on the five principal axes."""
    prepared = model_flights(spark, data_dir)
    pca = fitted_flight_pca(spark, prepared, model_store(spark, data_dir))
    return project(prepared, pca).select(*KEYS, *PCA_COLUMNS, LABEL)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loading of each scaled feature on each principal axis."""
    prepared = model_flights(spark, data_dir)
    return FittedPCA.fit(prepared, "features_scaled", PCA_COMPONENTS).loadings_table(spark, FEATURES)


def pca_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance carried by each principal component."""
    prepared = model_flights(spark, data_dir)
    return FittedPCA.fit(prepared, "features_scaled", PCA_COMPONENTS).shares_table(spark)


def component_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the five component scores and arrival delay."""
    return stats.correlation_matrix(pca_projection(spark, data_dir), PCA_COLUMNS + [LABEL])


EMBEDDING_WIDTH = 64
EMBEDDING_COMPONENTS = 8


def embedding_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings projected on their top eight principal axes."""
    emb = spark.read.parquet(table_path(data_dir, "embeddings"))
    vec = F.col("embedding").cast("array<double>")
    complete = emb.where(
        (F.size(vec) == EMBEDDING_WIDTH) & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x))
    ).select("vec_id", vec.alias("v"))
    pca = FittedPCA.fit(complete, "v", EMBEDDING_COMPONENTS)
    entries = [F.col("v")[i] for i in range(EMBEDDING_WIDTH)]
    share = F.array(*[F.lit(float(s)) for s in pca.shares])
    return complete.select("vec_id", F.array(*pca.scores(entries)).alias("pca"), share.alias("share"))


# ----------------------------------------------------------------- linear


def linear_fit(df: DataFrame, entries: list[Column], terms: list[str], reg: float, alpha: float) -> linear.LinearModel:
    m = linear.grouped_moments(df, entries, F.col(LABEL))
    moments = m.get(0, linear.Moments.empty(len(entries) + 1))
    return linear.LinearModel.fit(moments, terms, reg, alpha)


def ridge_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 0.001) on the five scaled features of all flights."""
    prepared = model_flights(spark, data_dir)
    return linear_fit(prepared, scaled_entries(), FEATURES, 0.001, 0.0).table(spark)


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (penalty 0.1, even L1/L2 mix) on the scaled features."""
    prepared = model_flights(spark, data_dir)
    return linear_fit(prepared, scaled_entries(), FEATURES, 0.1, 0.5).table(spark)


def principal_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 0.001) on the five principal-component scores."""
    scores = pca_projection(spark, data_dir)
    entries = [F.col(c) for c in PCA_COLUMNS]
    return linear_fit(scores, entries, PCA_COLUMNS, 0.001, 0.0).table(spark)


def linear_search(
    df: DataFrame, entries: list[Column], terms: list[str], label: str = LABEL
) -> linear.LinearSearch:
    """Grid search over ``LINEAR_GRID`` from one aggregate of fold moments.

    ``df`` carries ``is_test`` and ``fold``; test rows form group -1.
    """
    return linear_searches(df, [(entries, terms)], label)[0]


def linear_searches(
    df: DataFrame, inputs: list[tuple[list[Column], list[str]]], label: str = LABEL
) -> list[linear.LinearSearch]:
    """A ``linear_search`` for each choice of entries and terms, all from one pass over the rows."""
    part = F.when(F.col("is_test"), F.lit(-1)).otherwise(F.col("fold"))
    together = [e for entries, _ in inputs for e in entries]
    moments = linear.grouped_moments(df, together, F.col(label), part)
    searches, start = [], 0
    for entries, terms in inputs:
        places = [*range(start, start + len(entries)), len(together)]
        start += len(entries)
        own = {f: moments[f].of(places) if f in moments else linear.Moments.empty(len(places)) for f in range(-1, NUM_FOLDS)}
        test = own.pop(-1)
        searches.append(linear.cross_validate(own, terms, LINEAR_GRID, test))
    return searches


@dataclass
class Tuned:
    predictions: DataFrame
    search: object
    holdout: DataFrame


def _holdout_table(spark: SparkSession, r2, rmse, n) -> DataFrame:
    return spark.createDataFrame([(int(n), r2, rmse)], "flights bigint, r2 double, rmse double")


def tune_linear(
    spark: SparkSession,
    df: DataFrame,
    entries: list[Column],
    terms: list[str],
    store: ArtifactStore,
    kind: str,
    label: str = LABEL,
) -> Tuned:
    """Search, refit and save a linear model of any label; predict every row."""
    search = linear_search(df, entries, terms, label)
    search.model.params["label"] = label
    store.save(kind, lambda p: search.model.save(spark, p))
    preds = df.select(
        *KEYS,
        "is_test",
        label,
        search.model.predict(entries).alias("prediction"),
        F.lit(search.model.params["reg_param"]).cast("double").alias("reg_param"),
        F.lit(search.model.params["elastic_net"]).cast("double").alias("elastic_net"),
    )
    holdout = stats.regression_quality(preds.where(F.col("is_test")), label, "prediction")
    return Tuned(preds, search, holdout)


def _tuned_linear(spark: SparkSession, data_dir: str) -> Tuned:
    prepared = with_split(model_flights(spark, data_dir))
    store = model_store(spark, data_dir)
    out = new_run_dir(spark, data_dir, "tune_linear")
    tuned = tune_linear(spark, prepared, scaled_entries(), FEATURES, store, "lr")
    write_table(tuned.holdout, f"{out}/holdout_quality")
    return tuned


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold R2 of the nine linear candidates; the winner marked."""
    prepared = with_split(model_flights(spark, data_dir))
    return linear_search(prepared.where(~F.col("is_test")), scaled_entries(), FEATURES).table(spark)


def tune_linear_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned linear model's prediction for every prepared flight."""
    return _tuned_linear(spark, data_dir).predictions


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and scaled-feature coefficients of the tuned linear model."""
    return _tuned_linear(spark, data_dir).search.model.table(spark)


def holdout_error_by_departure_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row R2 and RMSE of the tuned linear model per departure period."""
    prepared = with_split(model_flights(spark, data_dir))
    search = linear_search(prepared, scaled_entries(), FEATURES)
    test = prepared.where(F.col("is_test")).withColumn("prediction", search.model.predict(scaled_entries()))
    return stats.regression_quality(test, LABEL, "prediction", group_by=["DepTimePeriod"])


def holdout_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row R2 and RMSE of the tuned linear model per flight month.

    A month whose error stands out points at seasonal effects the five
    features do not carry, or at drift between history and new data.
    """
    prepared = with_split(model_flights(spark, data_dir))
    search = linear_search(prepared, scaled_entries(), FEATURES)
    test = prepared.where(F.col("is_test")).withColumn("prediction", search.model.predict(scaled_entries()))
    return stats.regression_quality(test, LABEL, "prediction", group_by=["Month"])


def holdout_error_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row R2 and RMSE of the tuned linear model per route.

    Partial aggregation makes a hub route one row per task before the shuffle.
    """
    prepared = with_split(model_flights(spark, data_dir))
    search = linear_search(prepared, scaled_entries(), FEATURES)
    test = prepared.where(F.col("is_test")).withColumn("prediction", search.model.predict(scaled_entries()))
    return stats.regression_quality(test, LABEL, "prediction", group_by=["Route"])


def _pca_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ArtifactStore]:
    prepared = model_flights(spark, data_dir)
    store = model_store(spark, data_dir)
    pca = fitted_flight_pca(spark, prepared, store)
    return with_split(project(prepared, pca)), store


def tune_pca_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned linear model on principal-component scores, every flight."""
    scored, store = _pca_scored(spark, data_dir)
    out = new_run_dir(spark, data_dir, "tune_pca")
    tuned = tune_linear(spark, scored, [F.col(c) for c in PCA_COLUMNS], PCA_COLUMNS, store, "lr_pca")
    write_table(tuned.holdout, f"{out}/holdout_quality")
    return tuned.predictions


# ------------------------------------------------------------------- tree


def tree_search(train: DataFrame, label: str = LABEL) -> tree.TreeSearch:
    """Tune a tree for any label over ``features_scaled``; ``train`` carries ``fold``."""
    return tree.cross_validate_tree(
        train, "features_scaled", label, "fold", TREE_MAX_DEPTHS, TREE_MAX_BINS, NUM_FOLDS
    )


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold R2 of each tree depth; the winner marked."""
    prepared = with_split(model_flights(spark, data_dir))
    return tree_search(prepared.where(~F.col("is_test"))).table(spark)


def tune_tree_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned tree's prediction for every prepared flight."""
    prepared = with_split(model_flights(spark, data_dir))
    search = tree_search(prepared.where(~F.col("is_test")))
    store = model_store(spark, data_dir)
    store.save("dt", search.model.save)
    preds = tree.predict(search.model, prepared, "features_scaled").select(
        *KEYS, "is_test", LABEL, "prediction", F.lit(search.depths[search.best]).cast("int").alias("max_depth")
    )
    out = new_run_dir(spark, data_dir, "tune_tree")
    write_table(stats.regression_quality(preds.where(F.col("is_test")), LABEL, "prediction"), f"{out}/holdout_quality")
    return preds


def regression_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One depth-15, 32-bin tree on all prepared flights and its predictions."""
    prepared = model_flights(spark, data_dir)
    model = tree.fit_tree(prepared, "features_scaled", LABEL, 15, TREE_MAX_BINS)
    return tree.predict(model, prepared, "features_scaled").select(*KEYS, LABEL, "prediction")


# ------------------------------------------------------ train and compare


REPORT_SCHEMA = (
    "model string, reg_param double, elastic_net double, max_depth int, max_bins int, r2 double, rmse double"
)


def train_and_compare(
    spark: SparkSession,
    data_dir: str,
    history: DataFrame | None = None,
    store: ArtifactStore | None = None,
    test_fraction: float = TEST_FRACTION,
    correlations: bool = True,
) -> tuple[DataFrame, str]:
    """Tune lr, dt and lr_pca over one holdout; save them as one bundle.

    With ``correlations`` the correlation matrices of the flight table and of
    the component scores are written too, which takes several more passes.

    Flights come from the folder's history table unless ``history`` is given,
    and models go to the folder's own store unless ``store`` is.
    Returns the comparison report and the bundle folder, which holds the
    scaler, the PCA and the three winning models.
    """
    store = store or model_store(spark, data_dir)
    out = new_run_dir(spark, data_dir, "train")
    history = _history(spark, data_dir) if history is None else history
    prep = prepare(spark, history, store, f"{out}/prepare")
    prepared = with_split(prep.table, test_fraction)
    pca = FittedPCA.fit(prepared, "features_scaled", PCA_COMPONENTS)
    scored = project(prepared, pca)
    if correlations:
        write_table(stats.correlation_matrix(prep.table, CORRELATION_COLUMNS), f"{out}/numeric_correlation")
        write_table(stats.correlation_matrix(scored, PCA_COLUMNS + [LABEL]), f"{out}/component_correlation")

    scores = [F.col(c) for c in PCA_COLUMNS]
    lr, lr_pca = linear_searches(scored, [(scaled_entries(), FEATURES), (scores, PCA_COLUMNS)])
    dt = tree_search(prepared.where(~F.col("is_test")))
    dt_quality = stats.regression_quality(
        tree.predict(dt.model, prepared.where(F.col("is_test")), "features_scaled"), LABEL, "prediction"
    ).first()

    models = SavedModels(prep.factors, pca, lr.model, dt.model, lr_pca.model)
    bundle = store.save("delay_models", lambda p: models.save(spark, p))
    rows = [
        ("lr", lr.model.params["reg_param"], lr.model.params["elastic_net"], None, None, *lr.holdout),
        ("dt", None, None, dt.depths[dt.best], TREE_MAX_BINS, dt_quality["r2"], dt_quality["rmse"]),
        ("lr_pca", lr_pca.model.params["reg_param"], lr_pca.model.params["elastic_net"], None, None, *lr_pca.holdout),
    ]
    report = write_table(spark.createDataFrame(rows, REPORT_SCHEMA), f"{out}/report")
    return report, bundle


def train_and_compare_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R2 and RMSE of the three tuned delay models, with their parameters."""
    return train_and_compare(spark, data_dir)[0]


# ---------------------------------------------------------------- scoring


@dataclass
class SavedModels:
    factors: ScaleFactors
    pca: FittedPCA
    lr: linear.LinearModel
    dt: DecisionTreeRegressionModel
    lr_pca: linear.LinearModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedModels":
        return cls(
            ScaleFactors.load(spark, f"{path}/scaler"),
            FittedPCA.load(f"{path}/pca"),
            linear.LinearModel.load(spark, f"{path}/lr"),
            DecisionTreeRegressionModel.load(f"{path}/dt"),
            linear.LinearModel.load(spark, f"{path}/lr_pca"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.factors.save(spark, f"{path}/scaler")
        self.pca.save(f"{path}/pca")
        self.lr.save(spark, f"{path}/lr")
        self.dt.save(f"{path}/dt")
        self.lr_pca.save(spark, f"{path}/lr_pca")


def saved_models(
    spark: SparkSession, data_dir: str, history: Callable[[], DataFrame | None] = lambda: None
) -> SavedModels:
    """The newest saved bundle; trained first, on ``history()``, when none exists yet."""
    path = model_store(spark, data_dir).latest("delay_models")
    if path is None:
        path = train_and_compare(spark, data_dir, history())[1]
    return SavedModels.load(spark, path)


DELIVERY_KEYS = ["source_file", "line_no", "delivery_id"]


def in_range() -> Column:
    """Whether a flight's clock and calendar values lie within the bucket edges."""
    return (
        F.col("CRSDepTime").between(0, 2400)
        & F.col("DayofMonth").between(1, 31)
        & F.col("DayOfWeek").between(1, 7)
    )


def scorable(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered flights ready to score, and those left out for range.

    Cleaning is that of the history except that the label may be missing.
    Flights whose clock or calendar values lie outside the bucket edges are
    set aside instead of stopping the job.
    """
    cleaned = cleaning.clean_flights(flights, DELIVERY_KEYS, optional=[LABEL])
    return cleaned.where(in_range()), cleaned.where(~in_range())


def score(
    models: SavedModels, flights: DataFrame, model_name: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Predictions of one saved model: keys, label, prediction, carried columns."""
    df = flights.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime")).withColumn(
        "features_scaled", models.factors.scale_columns(FEATURES)
    )
    if model_name == "lr":
        pred = models.lr.predict(scaled_entries())
        return df.select(*DELIVERY_KEYS, LABEL, pred.alias("prediction"), *carry)
    if model_name == "lr_pca":
        scores = models.pca.scores(scaled_entries())
        return df.select(*DELIVERY_KEYS, LABEL, models.lr_pca.predict(scores).alias("prediction"), *carry)
    out = tree.predict(models.dt, df, "features_scaled")
    return out.select(*DELIVERY_KEYS, LABEL, "prediction", *carry)


def check_model_name(model_name: str) -> None:
    if model_name not in MODEL_NAMES:
        raise ValueError(f"unknown model {model_name!r}; choose one of {', '.join(MODEL_NAMES)}")


def score_deliveries(spark: SparkSession, data_dir: str, model_name: str = "lr") -> DataFrame:
    """Score the delivered flights of a folder of tables with a saved model."""
    check_model_name(model_name)
    models = saved_models(spark, data_dir)
    out = new_run_dir(spark, data_dir, f"score_{model_name}")
    flights = ingest(read_deliveries(spark, data_dir), f"{out}/ingest").flights
    return write_scores(models, flights, model_name, out)


def write_scores(models: SavedModels, flights: DataFrame, model_name: str, out: str) -> DataFrame:
    """Write predictions, the count of flights left out for range, and
    R2/RMSE over labelled rows; return the predictions."""
    ready, left_out = scorable(flights)
    write_table(left_out.agg(F.count(F.lit(1)).alias("left_out_for_range")), f"{out}/left_out")
    preds = write_table(score(models, ready, model_name), f"{out}/predictions")
    write_table(stats.regression_quality(preds, LABEL, "prediction", count_name="labelled_flights"), f"{out}/quality")
    return preds


def score_flight_files(spark: SparkSession, data_dir: str, model_name: str = "lr") -> DataFrame:
    """Delivered flights scored with a saved model, the linear one by default."""
    return score_deliveries(spark, data_dir, model_name)


def scoring_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and RMSE of each saved model over labelled delivered flights."""
    models = saved_models(spark, data_dir)
    out = new_run_dir(spark, data_dir, "score_all")
    flights = ingest(read_deliveries(spark, data_dir), f"{out}/ingest").flights
    ready = write_table(scorable(flights)[0], f"{out}/ready")
    parts = [
        stats.regression_quality(score(models, ready, name), LABEL, "prediction", count_name="labelled_flights")
        .select(F.lit(name).alias("model"), "*")
        for name in MODEL_NAMES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def scoring_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and RMSE of each saved model per flight month of the labelled
    delivered flights: a month whose error grows shows when retraining is
    due."""
    models = saved_models(spark, data_dir)
    out = new_run_dir(spark, data_dir, "score_by_month")
    flights = ingest(read_deliveries(spark, data_dir), f"{out}/ingest").flights
    ready = write_table(scorable(flights)[0], f"{out}/ready")
    parts = [
        stats.regression_quality(
            score(models, ready, name, carry=("Month",)), LABEL, "prediction",
            group_by=["Month"], count_name="labelled_flights",
        ).select(F.lit(name).alias("model"), "*")
        for name in MODEL_NAMES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
