"""Changes made by files that are sent again, against the versions counted row by row."""

from collections import Counter, defaultdict

import pytest

from delaycast.layout import LAYOUT_NAMES
from delaycast.plans import ingest, redelivery
from delaycast.sources.history import read_history


def _records(rows):
    found = defaultdict(dict)
    for r in rows:
        found[r.source_file][r.line_no] = tuple(None if r[c] == "NA" else r[c] for c in LAYOUT_NAMES)
    return {name: Counter(lines.values()) for name, lines in found.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_changes_equal_the_difference_of_versions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    deliveries = ingest.read_deliveries(spark, folder)
    new = _records(ingest.ingest(deliveries).flights.collect())
    chosen = {r.base_name: r for r in ingest.pick_one_file_form(spark, folder).collect()}
    history = _records(read_history(spark, f"{folder}/ontime_rows.parquet").collect())
    expected = {}
    for name, records in new.items():
        # What a full ingest would have given just before the newest version came.
        files = deliveries.files.where(deliveries.files.delivered_at < chosen[name].delivered_at)
        old = history.get(name)
        if chosen[name].sources > 1:
            earlier = ingest.ingest(ingest.Deliveries(files, deliveries.lines)).flights.where(f"source_file = '{name}'")
            old = _records(earlier.collect()).get(name, old)
        for record in set(records) | set(old) if old else ():
            if records[record] != old[record]:
                expected[name, *record] = (old[record], records[record])
    rows = redelivery.redelivered_flight_changes(spark, folder).collect()
    assert expected and {tuple(r)[:-2]: tuple(r)[-2:] for r in rows} == expected and len(rows) == len(expected)
