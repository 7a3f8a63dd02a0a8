"""Physical plans: filters and column pruning reach the scan, parsing and
statistics stay in the JVM."""

import contextlib
import io
import re

from delaycast.plans import departure_context, ingest
from delaycast.plans import history_queries as h


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(h.departure_delay_slope(spark, small_dir))
    assert "EqualTo(Cancelled,0)" in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    fields = {f.split(":")[0] for f in schema[len("ReadSchema: struct<") : -1].split(",")}
    for dropped in ["Year", "TailNum", "FlightNum", "ArrTime", "CarrierDelay", "source_file"]:
        assert dropped not in fields


def test_projection_reads_only_its_columns(spark, small_dir):
    plan = _plan(h.route_key(spark, small_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert schema == "ReadSchema: struct<Origin:string,Dest:string,source_file:string,line_no:int>"


def test_line_parsing_has_no_python_worker(spark, small_dir):
    d = ingest.read_deliveries(spark, small_dir)
    plan = _plan(ingest.ingest(d).flights)
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan
    assert "BroadcastHashJoin" in plan
    assert "Generate" in plan


def test_recent_delays_shuffle_flights_once(spark, small_dir):
    plan = _plan(departure_context.recent_origin_delay(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "Broadcast" not in plan
