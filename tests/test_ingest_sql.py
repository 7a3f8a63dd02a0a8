"""Each delivered-file job equals its reference SQL, on regular and odd rows."""

import pytest

from delaycast.plans import ingest as q
from delaycast.plans import ingest_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (q.ingest_flight_directory, sql.INGEST_FLIGHT_DIRECTORY_SQL),
    (q.scan_flight_csv, sql.SCAN_FLIGHT_CSV_SQL),
    (q.read_bz2_flight_files, sql.READ_BZ2_FLIGHT_FILES_SQL),
    (q.read_zipped_flight_files, sql.READ_ZIPPED_FLIGHT_FILES_SQL),
    (q.pick_one_file_form, sql.PICK_ONE_FILE_FORM_SQL),
    (q.validate_flight_files, sql.VALIDATE_FLIGHT_FILES_SQL),
    (q.quarantine_bad_flight_lines, sql.QUARANTINE_BAD_FLIGHT_LINES_SQL),
    (q.merge_deliveries_into_history, sql.MERGE_DELIVERIES_INTO_HISTORY_SQL),
    (q.clock_value_range_check, sql.CLOCK_VALUE_RANGE_CHECK_SQL),
    (q.index_with_unseen_categories, sql.INDEX_WITH_UNSEEN_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, query):
    assert_same_rows(job(spark, mid_dir), mid_dir, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def test_streaming_counts_sql(spark, mid_dir):
    from delaycast.streaming.jobs import streaming_cleaning_counts

    assert_same_rows(streaming_cleaning_counts(spark, mid_dir), mid_dir, sql.STREAMING_CLEANING_COUNTS_SQL)
