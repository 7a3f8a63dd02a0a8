"""Flight files on storage: plain CSV, bzip2 CSV and zip archives.

Files are turned into the same ``(delivery_id, member, line_no, line)``
line table that delivered files are stored as, and then parsed by the
rules in ``sources.delivered``, so headers, malformed lines and NULLs are
treated identically whatever the container.

* Plain and bzip2 files are read with Spark's line reader, which splits
  large files across tasks (Hadoop's bzip2 codec is splittable).  Exact line
  numbers come from the split each line was read from: one aggregate gives
  every split's row count and first row id, cumulative counts per file give
  each split's offset.  Lines end at ``\n`` only, so a carriage return
  stays part of its line.
* Zip archives are opened on the executors (``mapInPandas``) straight from
  storage through Arrow's file systems.  Their directories are read first, then
  each member by a task of its own, as a stream in bounded batches, so neither
  an archive nor a member is held in memory whole.  The lines are written once.
  Member names are never used as paths.
* A directory is listed without reading file contents; each file gets a
  delivery id from its path.  Within a directory a file name present in
  several forms counts once: zip over bzip2 over plain.
"""

from __future__ import annotations

import bz2
import io
import itertools
import sys
import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.plans.ingest import Deliveries, IngestResult, ingest
from delaycast.plans.store import write_table
from delaycast.session import shared_dir

# The archive reader runs in Python workers; shipping this module's
# functions by value means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "delivery_id bigint, member string, line_no int, line string"
MEMBERS_SCHEMA = "delivery_id bigint, path string, place int, member string"
_ROWS_PER_BATCH = 50_000


def _form_of(path):
    return (
        F.when(path.endswith(".csv.bz2"), F.lit("csv.bz2"))
        .when(path.endswith(".csv"), F.lit("csv"))
        .when(path.endswith(".zip"), F.lit("zip"))
    )


def _delivery_id(path):
    """Id of a file, from its path as Spark's metadata column has it."""
    return F.abs(F.xxhash64(path))


def list_flight_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Manifest rows for CSV, bzip2 CSV and zip files under the paths.

    Only file metadata is read.  All files share one ``delivered_at`` so
    that, within a directory, precedence goes by form alone.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths if isinstance(paths, str) else list(paths))
        .select("path", "length", _delivery_id(F.col("_metadata.file_path")).alias("delivery_id"))
    )
    return (
        listing.withColumn("form", _form_of(F.col("path")))
        .where(F.col("form").isNotNull())
        .select(
            "delivery_id",
            "path",
            "form",
            F.lit("1970-01-01 00:00:00").cast("timestamp").alias("delivered_at"),
            F.col("length").alias("size_bytes"),
        )
    )


def text_lines(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Numbered lines of the plain and bzip2 files of a manifest."""
    from delaycast.operators.joins import lookup_join

    paths = [r["path"] for r in manifest.where(F.col("form").isin("csv", "csv.bz2")).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)

    # Written once: how files are split can differ from scan to scan.
    scanned = write_table(
        spark.read.option("lineSep", "\n").text(paths).select(
            _delivery_id(F.col("_metadata.file_path")).alias("delivery_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        ),
        f"{shared_dir(spark)}/text-lines-{uuid.uuid4().hex}",
    )

    # Rows of one split are read in order into one partition, so the row id
    # minus the split's first row id is the line's position in the split.
    splits = scanned.groupBy("delivery_id", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("delivery_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).checkpoint(
        eager=True
    )
    numbered = lookup_join(
        scanned, splits.select("delivery_id", "block", "first_id", "offset"), ["delivery_id", "block"], "inner"
    )
    return numbered.select(
        "delivery_id",
        F.lit(None).cast("string").alias("member"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "line",
    )


def _open_input(path: str):
    """A seekable input stream for a storage path, through Arrow."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = "/" + path[len("file:") :].lstrip("/")
        return pafs.LocalFileSystem().open_input_file(local)
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _member_lines(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[str]:
    stream = archive.open(info)
    if info.filename.endswith(".bz2"):
        stream = bz2.BZ2File(stream)
    text = io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline="\n")
    for line in text:
        yield line[:-1] if line.endswith("\n") else line


def _archive_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places and names of the members in each archive's directory."""
    for batch in batches:
        for delivery_id, path in zip(batch["delivery_id"], batch["path"]):
            with _open_input(path) as handle, zipfile.ZipFile(handle) as archive:
                found = [(k, info.filename) for k, info in enumerate(archive.infolist()) if not info.is_dir()]
            members = pd.DataFrame(found, columns=["place", "member"]).astype({"place": "int32"})
            yield members.assign(delivery_id=delivery_id, path=path)[["delivery_id", "path", "place", "member"]]


def _lines_of_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbered lines of the listed members."""
    for batch in batches:
        for delivery_id, path, place, member in batch.itertuples(index=False):
            with _open_input(path) as handle, zipfile.ZipFile(handle) as archive:
                lines = _member_lines(archive, archive.infolist()[place])
                start = 1
                while chunk := list(itertools.islice(lines, _ROWS_PER_BATCH)):
                    yield _frame(delivery_id, member, start, chunk)
                    start += len(chunk)


def _frame(delivery_id: int, member: str, start: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "delivery_id": delivery_id,
            "member": member,
            "line_no": range(start, start + len(lines)),
            "line": lines,
        }
    ).astype({"delivery_id": "int64", "line_no": "int32"})


def zip_members(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The members of all zip files of a manifest, each in a partition of its own."""
    archives = manifest.where(F.col("form") == "zip").select("delivery_id", "path")
    listed = archives.repartition(max(archives.count(), 1)).mapInPandas(_archive_members, MEMBERS_SCHEMA)
    listed = write_table(listed, f"{shared_dir(spark)}/zip-members-{uuid.uuid4().hex}")
    # Dealt out in turn from one partition: names only, and no task gets two while another has none.
    return listed.coalesce(1).repartition(max(listed.count(), 1))


def zip_lines(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Numbered lines of every member of the zip files of a manifest; each member is unpacked once."""
    lines = zip_members(spark, manifest).mapInPandas(_lines_of_members, LINES_SCHEMA)
    return write_table(lines, f"{shared_dir(spark)}/zip-lines-{uuid.uuid4().hex}")


def read_flight_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str | None = None) -> IngestResult:
    """Typed flights, quarantine and sources of the flight files under paths."""
    manifest = list_flight_files(spark, paths).checkpoint(eager=True)
    lines = text_lines(spark, manifest).unionByName(zip_lines(spark, manifest))
    return ingest(Deliveries(manifest, lines), out_dir)


def flight_file_rows(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed rows of every CSV source under the paths, each file on its own.

    No choice is made between files sharing a name; rows carry the file's
    path, form and zip member.
    """
    from delaycast.sources import delivered

    manifest = list_flight_files(spark, paths).checkpoint(eager=True)
    lines = text_lines(spark, manifest).unionByName(zip_lines(spark, manifest))
    sources = delivered.source_table(manifest, lines)
    rows = delivered.flight_rows(delivered.classify_lines(lines, sources), ("form", "member"))
    from delaycast.operators.joins import lookup_join

    return lookup_join(rows, manifest.select("delivery_id", "path"), "delivery_id", "inner")
