"""Jobs that turn delivered flight files into typed tables.

Input is the delivery manifest (``delivered_files``) and the text of every
delivered file (``delivered_lines``).  Outputs are the typed flight table,
the quarantine of lines that could not become rows, a per-source report,
and the history merged with new deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import CATEGORY_COLUMNS
from delaycast.operators import encoding
from delaycast.operators.joins import lookup_join
from delaycast.plans import history_queries
from delaycast.plans.store import new_run_dir, write_table
from delaycast.session import table_path
from delaycast.sources import delivered
from delaycast.sources.history import read_history


@dataclass
class Deliveries:
    files: DataFrame
    lines: DataFrame


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(
        spark.read.parquet(table_path(data_dir, "delivered_files")),
        spark.read.parquet(table_path(data_dir, "delivered_lines")),
    )


@dataclass
class IngestResult:
    flights: DataFrame
    quarantine: DataFrame
    sources: DataFrame


def ingest(deliveries: Deliveries, out_dir: str | None = None) -> IngestResult:
    """Typed flights and quarantined lines of the chosen source per name.

    With ``out_dir`` every line is parsed once into one table there
    (``parsed``), and both results are read from it.
    """
    sources = delivered.source_table(deliveries.files, deliveries.lines)
    chosen = sources.where(F.col("chosen"))
    classified = delivered.classify_lines(deliveries.lines, chosen)
    if out_dir is not None:
        classified = write_table(delivered.parsed_lines(classified), f"{out_dir}/parsed")
    return IngestResult(delivered.flight_rows(classified), delivered.quarantined_lines(classified), sources)


def ingest_flight_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed flight table from every delivered file, one source per name."""
    out = new_run_dir(spark, data_dir, "ingest")
    return ingest(read_deliveries(spark, data_dir), out).flights


def quarantine_bad_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the chosen sources that cannot become rows, with the reason."""
    out = new_run_dir(spark, data_dir, "ingest")
    return ingest(read_deliveries(spark, data_dir), out).quarantine


def validate_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV source: chosen or not, header check, data/valid/malformed lines."""
    d = read_deliveries(spark, data_dir)
    sources = delivered.source_table(d.files, d.lines)
    classified = delivered.classify_lines(d.lines, sources)
    return delivered.source_report(classified, sources)


def pick_one_file_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source that counts for each base name, and how many competed."""
    d = read_deliveries(spark, data_dir)
    sources = delivered.choose_sources(delivered.csv_sources(d.files, d.lines))
    return sources.where(F.col("chosen")).select(
        "base_name", "delivery_id", "member", "form", "delivered_at", F.col("sources").cast("bigint")
    )


def _rows_of_form(spark: SparkSession, data_dir: str, form: str, extra: tuple[str, ...] = ()) -> DataFrame:
    d = read_deliveries(spark, data_dir)
    sources = delivered.source_table(d.files, d.lines).where(F.col("form") == form)
    return delivered.flight_rows(delivered.classify_lines(d.lines, sources), extra)


def scan_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every plain CSV delivery, each file on its own."""
    return _rows_of_form(spark, data_dir, "csv")


def read_bz2_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every bzip2 CSV delivery, each file on its own."""
    return _rows_of_form(spark, data_dir, "csv.bz2")


def read_zipped_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the CSV members of every zip delivery."""
    return _rows_of_form(spark, data_dir, "zip", ("member",))


def merge_into_history(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """History rows of files not delivered again, plus every parsed row.

    A delivered file replaces every history row carrying its name.  The set
    of delivered names (one row per file) is the lookup side of a checked
    anti-join, so the history is never shuffled for it.
    """
    names = parsed.select("source_file").distinct().checkpoint(eager=True)
    kept = lookup_join(history, names, "source_file", "left_anti").withColumn(
        "delivery_id", F.lit(None).cast("bigint")
    )
    return kept.select(*delivered.FLIGHT_COLUMNS).unionByName(parsed.select(*delivered.FLIGHT_COLUMNS))


def merge_deliveries_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parsed deliveries into the history, file by file; written."""
    out = new_run_dir(spark, data_dir, "merge")
    parsed = ingest(read_deliveries(spark, data_dir), f"{out}/ingest").flights
    history = read_history(spark, table_path(data_dir, "ontime_rows"))
    return write_table(merge_into_history(history, parsed), f"{out}/history")


# Columns checked against the bucket edges: name, lowest and highest value.
RANGE_CHECKS = [("CRSDepTime", 0, 2400), ("DayofMonth", 1, 31), ("DayOfWeek", 1, 7)]


def out_of_range(flights: DataFrame) -> DataFrame:
    """One row per flight and column whose value lies outside its edges."""
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                         ((F.col(name) < lo) | (F.col(name) > hi)).alias("bad"))
                for name, lo, hi in RANGE_CHECKS
            ]
        )
    ).alias("e")
    return (
        flights.select("source_file", "line_no", entries)
        .where(F.col("e.bad"))
        .select("source_file", "line_no", "e.column_name", F.col("e.value").cast("int").alias("value"))
    )


def clock_value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flights whose clock or calendar values would stop encoding."""
    flights = ingest(read_deliveries(spark, data_dir)).flights
    return out_of_range(flights)


def index_with_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """History category indexes applied to delivered flights, unseen codes
    sharing one spare index per column."""
    index = encoding.FrequencyIndex(history_queries.category_frequency_index(spark, data_dir))
    flights = ingest(read_deliveries(spark, data_dir)).flights.withColumn(
        "Route", F.concat("Origin", "Dest")
    )
    indexed = index.apply(flights, CATEGORY_COLUMNS, unseen="keep")
    return indexed.select(
        "source_file", "line_no", "delivery_id", *[f"{c}_index" for c in CATEGORY_COLUMNS]
    )

