"""Jobs over the flight history table and the shared example tables.

Each function takes a session and the folder holding the input tables and
returns the result as a DataFrame; nothing is collected except fitted
parameters of bounded size (cut points, scale factors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaycast import functions as fn
from delaycast.layout import CATEGORY_COLUMNS, FEATURES, KEYS, LABEL
from delaycast.operators import cleaning, encoding, scaling, stats
from delaycast.session import table_path
from delaycast.sources.history import read_history


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight history table of an input folder."""
    return read_history(spark, table_path(data_dir, "ontime_rows"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights of the history (see ``cleaning.clean_flights``)."""
    return cleaning.clean_flights(history(spark, data_dir))


def drop_forbidden_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without the year and the columns only known after take-off."""
    return cleaning.drop_forbidden(history(spark, data_dir))


def drop_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without the tail and flight numbers."""
    return cleaning.drop_identifiers(history(spark, data_dir))


def keep_operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that operated, without the cancellation columns."""
    return cleaning.keep_operated(history(spark, data_dir))


def impute_missing_taxi_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with a missing taxi-out time read as 0."""
    return cleaning.impute_constant(history(spark, data_dir), "TaxiOut", 0)


def complete_case_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned flights: operated, taxi-out filled, route and total delay
    added, no missing value in any remaining column."""
    return cleaned(spark, data_dir)


def keep_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-text columns of the cleaned flights, with the file name key."""
    return cleaning.keep_non_text(cleaned(spark, data_dir), carry=["source_file"])


def route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directional route text of every history row."""
    h = history(spark, data_dir)
    return h.select(*KEYS, "Origin", "Dest", fn.route_key("Origin", "Dest").alias("Route"))


def total_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay plus taxi-out (missing taxi-out as 0) of every row."""
    h = history(spark, data_dir)
    return h.select(
        *KEYS, "DepDelay", "TaxiOut", fn.total_departure_delay().alias("TotalDepDelay")
    )


def weekday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of week and the first-part flag of every history row."""
    h = history(spark, data_dir)
    return h.select(*KEYS, "DayOfWeek", encoding.part_of_week("DayOfWeek").alias("Weekend")).withColumn(
        "Week", fn.weekday_flag("Weekend")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten cleaned flights in (file, line) order."""
    return cleaning.preview(cleaned(spark, data_dir), KEYS, 10)


def departure_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departure of each cleaned flight in six 4-hour periods."""
    return cleaned(spark, data_dir).select(
        *KEYS, "CRSDepTime", encoding.departure_period("CRSDepTime").alias("DepTimePeriod")
    )


def week_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month of each cleaned flight in four weeks."""
    return cleaned(spark, data_dir).select(
        *KEYS, "DayofMonth", encoding.week_of_month("DayofMonth").alias("MonthWeek")
    )


def part_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each cleaned flight in two parts (1-3, 4-7)."""
    return cleaned(spark, data_dir).select(
        *KEYS, "DayOfWeek", encoding.part_of_week("DayOfWeek").alias("Weekend")
    )


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of carrier, origin, destination and route."""
    return encoding.fit_frequency_index(cleaned(spark, data_dir), CATEGORY_COLUMNS, "flights")


def distance_decile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct approximate decile cuts of distance over cleaned flights."""
    cuts = encoding.quantile_cuts(cleaned(spark, data_dir), "Distance")
    rows = [(i + 1, c) for i, c in enumerate(cuts)]
    return spark.createDataFrame(rows, "cut_no int, cut double")


def distance_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile code of each cleaned flight's distance."""
    df = cleaned(spark, data_dir)
    cuts = encoding.quantile_cuts(df, "Distance")
    return df.select(*KEYS, "Distance", encoding.code_by_cuts("Distance", cuts).alias("Distance_coded"))


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime"))


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model features of each cleaned flight as one vector."""
    df = _with_period(cleaned(spark, data_dir))
    return df.select(*KEYS, scaling.assemble(FEATURES).alias("features"))


def feature_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the five features."""
    df = _with_period(cleaned(spark, data_dir))
    return scaling.ScaleFactors.fit(df, FEATURES).table(spark)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors divided by the sample standard deviations."""
    df = _with_period(cleaned(spark, data_dir))
    factors = scaling.ScaleFactors.fit(df, FEATURES)
    return df.select(*KEYS, factors.scale_columns().alias("features_scaled"))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows in total, operated, and left after cleaning."""
    return cleaning.stage_counts(history(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and 'NA' text counts of every history column."""
    return cleaning.missing_profile(history(spark, data_dir))


def repeated_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows occurring more than once, with their number of copies."""
    return cleaning.repeated_rows(history(spark, data_dir), KEYS)


def baseline_delay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and RMSE of departure delay taken as the arrival-delay prediction."""
    return stats.regression_quality(cleaned(spark, data_dir), LABEL, "DepDelay")


def baseline_error_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departure-delay baseline's R2 and RMSE per carrier."""
    return stats.regression_quality(
        cleaned(spark, data_dir), LABEL, "DepDelay", group_by=["UniqueCarrier"]
    )


def departure_delay_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of arrival delay on total departure delay."""
    return stats.simple_regression(cleaned(spark, data_dir), "TotalDepDelay", LABEL)


def lineitem_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of line-item return flag and line status."""
    items = spark.read.parquet(table_path(data_dir, "lineitem"))
    return encoding.fit_frequency_index(items, ["l_returnflag", "l_linestatus"], "rows_with_value")


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def _complete_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    items = spark.read.parquet(table_path(data_dir, "lineitem"))
    return cleaning.complete_cases(items, LINEITEM_MEASURES)


def lineitem_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the four line-item measures over complete rows."""
    return stats.correlation_matrix(_complete_lineitems(spark, data_dir), LINEITEM_MEASURES)


def lineitem_scaled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four line-item measures divided by their sample deviations."""
    items = _complete_lineitems(spark, data_dir)
    factors = scaling.ScaleFactors.fit(items, LINEITEM_MEASURES)
    return items.select("l_orderkey", "l_linenumber", factors.scale_columns().alias("scaled"))


def order_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile code of every order's total price."""
    orders = spark.read.parquet(table_path(data_dir, "orders"))
    priced = cleaning.complete_cases(orders, ["o_totalprice"])
    cuts = encoding.quantile_cuts(priced, "o_totalprice")
    return priced.select(
        "o_orderkey", "o_totalprice", encoding.code_by_cuts("o_totalprice", cuts).alias("bucket")
    )
