"""A linear delay model that a few absurd delays barely move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import FEATURES, LABEL
from delaycast.operators.robust import fit_huber
from delaycast.plans import modeling
from delaycast.plans.store import new_run_dir, write_table


def robust_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay by the five scaled features, fitted with the Huber loss.

    One row per term: ``value``, the same term's ``least_squares`` value, and
    ``knee``, the error in minutes from which on outliers pull no harder.  Terms
    that differ much show that few flights drive the usual fit.
    """
    entries = [e.alias(n) for e, n in zip(modeling.scaled_entries(), FEATURES)]
    flights = modeling.model_flights(spark, data_dir).select(*entries, LABEL)
    flights = write_table(flights, new_run_dir(spark, data_dir, "robust-fit"))
    features = [F.col(n) for n in FEATURES]
    robust = fit_huber(flights, features, F.col(LABEL), FEATURES)
    usual = modeling.linear_fit(flights, features, FEATURES, 0.0, 0.0)
    compared = robust.table(spark).join(usual.table(spark).withColumnRenamed("value", "least_squares"), "term")
    return compared.withColumn("knee", F.lit(float(robust.params["knee"])))
