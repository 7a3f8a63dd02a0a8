"""Each exact history job equals its reference SQL, on regular and odd rows."""

import pytest

from delaycast.plans import history_queries as q
from delaycast.plans import history_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (q.drop_forbidden_columns, sql.DROP_FORBIDDEN_COLUMNS_SQL),
    (q.drop_identifier_columns, sql.DROP_IDENTIFIER_COLUMNS_SQL),
    (q.keep_operated_flights, sql.KEEP_OPERATED_FLIGHTS_SQL),
    (q.impute_missing_taxi_out, sql.IMPUTE_MISSING_TAXI_OUT_SQL),
    (q.complete_case_filter, sql.COMPLETE_CASE_FILTER_SQL),
    (q.keep_numeric_columns, sql.KEEP_NUMERIC_COLUMNS_SQL),
    (q.route_key, sql.ROUTE_KEY_SQL),
    (q.total_departure_delay, sql.TOTAL_DEPARTURE_DELAY_SQL),
    (q.weekday_flag, sql.WEEKDAY_FLAG_SQL),
    (q.preview_rows, sql.PREVIEW_ROWS_SQL),
    (q.departure_period, sql.DEPARTURE_PERIOD_SQL),
    (q.week_of_month, sql.WEEK_OF_MONTH_SQL),
    (q.part_of_week, sql.PART_OF_WEEK_SQL),
    (q.category_frequency_index, sql.CATEGORY_FREQUENCY_INDEX_SQL),
    (q.assemble_feature_vector, sql.ASSEMBLE_FEATURE_VECTOR_SQL),
    (q.feature_scale_factors, sql.FEATURE_SCALE_FACTORS_SQL),
    (q.scale_features, sql.SCALE_FEATURES_SQL),
    (q.cleaning_row_counts, sql.CLEANING_ROW_COUNTS_SQL),
    (q.missing_value_profile, sql.MISSING_VALUE_PROFILE_SQL),
    (q.repeated_flight_rows, sql.REPEATED_FLIGHT_ROWS_SQL),
    (q.baseline_delay_metrics, sql.BASELINE_DELAY_METRICS_SQL),
    (q.baseline_error_by_carrier, sql.BASELINE_ERROR_BY_CARRIER_SQL),
    (q.departure_delay_slope, sql.DEPARTURE_DELAY_SLOPE_SQL),
    (q.lineitem_category_index, sql.LINEITEM_CATEGORY_INDEX_SQL),
    (q.lineitem_correlation_matrix, sql.LINEITEM_CORRELATION_MATRIX_SQL),
    (q.lineitem_scaled_prices, sql.LINEITEM_SCALED_PRICES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, query):
    assert_same_rows(job(spark, mid_dir), mid_dir, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), odd_dir, query)
