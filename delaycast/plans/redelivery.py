"""What a file that is sent again would change, before it replaces the version in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import KEYS, LAYOUT_NAMES, STRING_COLUMNS
from delaycast.operators.joins import lookup_join
from delaycast.plans.ingest import Deliveries, read_deliveries
from delaycast.plans.store import new_run_dir, write_table
from delaycast.session import table_path
from delaycast.sources import delivered
from delaycast.sources.history import read_history


def replaced_sources(sources: DataFrame) -> DataFrame:
    """The source that counted for each base name before the one that counts now was delivered."""
    newest = sources.where("chosen").select("base_name", F.col("delivered_at").alias("replaced_at"))
    earlier = sources.drop("chosen", "sources").join(newest, "base_name").where("delivered_at < replaced_at")
    return delivered.choose_sources(earlier).where("chosen")


def record_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records of each ``source_file`` that occur unequally often in two versions, with both counts.

    Line numbers don't matter, NULL equals NULL and the text NA.  Files that
    have no rows in one of the versions are left out.
    """
    files = old.select("source_file").distinct().intersect(new.select("source_file").distinct()).checkpoint(eager=True)
    values = {c: F.nullif(F.col(c), F.lit("NA")) for c in STRING_COLUMNS}
    both = old.select(*KEYS, *LAYOUT_NAMES, F.lit(0).alias("is_new")).unionByName(
        new.select(*KEYS, *LAYOUT_NAMES, F.lit(1).alias("is_new"))
    )
    lines = lookup_join(both, files, "source_file", "left_semi").withColumns(values)
    counts = lines.groupBy("source_file", *LAYOUT_NAMES).agg(
        F.count_if(F.col("is_new") == 0).alias("old_copies"), F.count_if(F.col("is_new") == 1).alias("new_copies")
    )
    return counts.where("old_copies != new_copies")


def file_changes(history: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Changes that each delivered file makes to its last version: an earlier delivery, or else the history's file."""
    sources = delivered.source_table(deliveries.files, deliveries.lines)
    before = delivered.with_headers(replaced_sources(sources.drop("header_line", "header_ok")), deliveries.lines).checkpoint(eager=True)
    new, sent = (
        delivered.flight_rows(delivered.classify_lines(deliveries.lines, s)) for s in (sources.where("chosen"), before)
    )
    sent_names = sent.select("source_file").distinct().checkpoint(eager=True)
    new_names = sources.where("chosen").select(F.col("base_name").alias("source_file")).checkpoint(eager=True)
    kept = lookup_join(lookup_join(history, new_names, "source_file", "left_semi"), sent_names, "source_file", "left_anti")
    old = kept.dropDuplicates(KEYS).select(*KEYS, *LAYOUT_NAMES).unionByName(sent.select(*KEYS, *LAYOUT_NAMES))
    return record_changes(old, new)


def redelivered_flight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records that files sent again add, drop or correct; the history stays as it is."""
    history = read_history(spark, table_path(data_dir, "ontime_rows"))
    changes = file_changes(history, read_deliveries(spark, data_dir))
    return write_table(changes, f"{new_run_dir(spark, data_dir, 'redelivered')}/changes")
