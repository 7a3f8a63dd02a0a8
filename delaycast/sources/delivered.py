"""Delivered flight files, stored as a manifest plus one row per text line.

A *CSV source* is a plain or bzip2 CSV delivery, or a ``*.csv`` /
``*.csv.bz2`` member of a zip delivery.  Its *base name* is the file or
member name without folder and without ``.bz2``; a later delivery of a base
name replaces the earlier one, and within one drop a zip member beats a
bzip2 file, which beats a plain file.

Parsing follows fixed rules: line 1 (one trailing carriage return removed)
must be exactly the 29 layout names; every other non-empty line is split at
every comma and becomes a row only with exactly 29 fields whose int fields
are ``NA``, empty, or ``-?digits`` within int range.  ``NA`` and empty read
as NULL; other text is kept as is.

The per-line work is a broadcast join of the line table to the (small)
source table followed by SQL expressions, so it runs in whole-stage codegen
and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import int_token, strip_one_cr, text_token
from delaycast.layout import HEADER_LINE, INT_COLUMNS, LAYOUT, LAYOUT_NAMES
from delaycast.operators.joins import lookup_join

# Precedence of forms among sources delivered at the same time.
FORM_RANK = {"zip": 3, "csv.bz2": 2, "csv": 1}

FLIGHT_COLUMNS = LAYOUT_NAMES + ["source_file", "line_no", "delivery_id"]


def strip_suffix(c: Column, suffix: str) -> Column:
    """The text without a trailing suffix, if it has it."""
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix))).otherwise(c)


def file_name(path: Column) -> Column:
    """The last component of a slash-separated path."""
    return F.element_at(F.split(path, "/", -1), -1)


def member_key(member: Column) -> Column:
    # Join key for (delivery_id, member): plain and bz2 files have no member.
    return F.coalesce(member, F.lit("\u0000"))


def csv_sources(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every CSV source with its base name, form, time and precedence.

    Columns: delivery_id, member, member_key, base_name, form,
    delivered_at, form_rank.  Zip members are found by a distinct over the
    member names of the line table (partially aggregated; one row per
    member reaches the shuffle).
    """
    plain = files.where(F.col("form").isin("csv", "csv.bz2")).select(
        "delivery_id",
        F.lit(None).cast("string").alias("member"),
        strip_suffix(file_name(F.col("path")), ".bz2").alias("base_name"),
        "form",
        "delivered_at",
    )
    members = (
        lines.where(
            F.col("member").isNotNull()
            & (F.col("member").endswith(".csv") | F.col("member").endswith(".csv.bz2"))
        )
        .select("delivery_id", "member")
        .distinct()
    )
    zips = files.where(F.col("form") == "zip").select("delivery_id", "form", "delivered_at")
    zipped = members.join(zips, "delivery_id").select(
        "delivery_id",
        "member",
        strip_suffix(file_name(F.col("member")), ".bz2").alias("base_name"),
        "form",
        "delivered_at",
    )
    rank = F.lit(0)
    for form, value in FORM_RANK.items():
        rank = F.when(F.col("form") == form, F.lit(value)).otherwise(rank)
    return plain.unionByName(zipped).withColumns(
        {"member_key": member_key(F.col("member")), "form_rank": rank}
    )


def lines_with_sources(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of CSV sources with the base name and form of each, and whether its header is right.

    ``files`` is a part of the manifest, small enough to broadcast; it may be a
    stream.  Which source counts for a base name isn't decided here.
    """
    keyed = lines.withColumn("member_key", member_key(F.col("member")))
    right = strip_one_cr(F.col("line")) == F.lit(HEADER_LINE)
    headers = keyed.where(F.col("line_no") == 1).groupBy("delivery_id", "member_key").agg(F.max(right).alias("header_ok"))
    headed = lookup_join(keyed, headers.checkpoint(eager=True), ["delivery_id", "member_key"]).fillna(False, ["header_ok"])
    joined = headed.join(F.broadcast(files.select("delivery_id", "path", "form")), "delivery_id")
    name = F.when(F.col("form") == "zip", F.col("member")).otherwise(F.col("path"))
    is_csv = name.endswith(".csv") | name.endswith(".csv.bz2")
    return joined.where(is_csv).withColumn("base_name", strip_suffix(file_name(name), ".bz2"))


def choose_sources(sources: DataFrame) -> DataFrame:
    """Mark the one source per base name that counts.

    Latest ``delivered_at`` wins; at equal times zip beats csv.bz2 beats
    csv; remaining ties go to the higher delivery id, then the member name.
    Adds ``chosen`` and ``sources`` (CSV sources sharing the base name).
    The window is partitioned by base name, so no single task sees more
    than one name's sources.
    """
    by_name = Window.partitionBy("base_name")
    order = by_name.orderBy(
        F.col("delivered_at").desc(),
        F.col("form_rank").desc(),
        F.col("delivery_id").desc(),
        F.col("member_key").desc(),
    )
    return sources.withColumns(
        {
            "chosen": F.row_number().over(order) == 1,
            "sources": F.count(F.lit(1)).over(by_name),
        }
    )


def with_headers(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``header_line`` (line 1 as stored) and ``header_ok``."""
    firsts = (
        lines.where(F.col("line_no") == 1)
        .select(
            "delivery_id",
            member_key(F.col("member")).alias("member_key"),
            F.col("line").alias("header_line"),
        )
        .dropDuplicates(["delivery_id", "member_key"])
    )
    return sources.join(firsts, ["delivery_id", "member_key"], "left").withColumn(
        "header_ok", F.coalesce(strip_one_cr(F.col("header_line")) == F.lit(HEADER_LINE), F.lit(False))
    )


def source_table(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sources with choice and header check, checkpointed for reuse.

    One row per delivered file or zip member: small next to the lines.
    """
    return with_headers(choose_sources(csv_sources(files, lines)), lines).checkpoint(eager=True)


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once for each row.

    They come from a one-row generator, so filters and projections that use
    them read their values; a filter would otherwise be pushed below the
    projection, with the whole expression in place of every reference.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def split_once(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the parts of each line that its check and its typed columns read.

    ``text`` is the line without one trailing carriage return, ``fields`` what
    lies between its commas (NULL where nothing or ``NA`` does), ``numbers`` the
    int value of each field, and ``ints_ok`` says whether all int fields may
    fill their columns.  The fields are gone through in loops: one expression for each of them would make a
    method so long that the JVM doesn't compile it.
    """
    text = strip_one_cr(F.col(line))
    split = with_once(df, text=text, fields=F.transform(F.split(text, ",", -1), text_token))
    typed = with_once(split, numbers=F.transform("fields", int_token))
    places = F.array(*[F.lit(LAYOUT_NAMES.index(name) + 1) for name in INT_COLUMNS])

    def fits(place: Column) -> Column:
        return F.try_element_at("fields", place).isNull() | F.try_element_at("numbers", place).isNotNull()

    return with_once(typed, ints_ok=F.forall(places, fits))


def parse_fields() -> dict[str, Column]:
    """Check and type the fields that ``split_once`` found.

    Returns expressions for ``n_fields``, ``valid`` (the line rule) and one
    typed value per layout column.
    """
    n = F.size("fields")
    out = {"n_fields": n, "valid": (n == len(LAYOUT_NAMES)) & F.col("ints_ok")}
    for i, (name, kind) in enumerate(LAYOUT):
        out[name] = F.get("numbers" if kind == "int" else "fields", F.lit(i))
    return out


def classify_lines(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Join every line to its source and evaluate the header and line rules.

    Adds the source columns plus ``text`` (carriage return removed),
    ``is_data`` (a non-empty line after the header), ``valid`` and
    ``reason`` (``header``, ``field_count``, ``bad_number`` or NULL).
    Lines of non-CSV zip members drop out in the inner join.
    """
    src = sources.select(
        "delivery_id", "member_key", "base_name", "form", "chosen", "header_ok"
    )
    keyed = lines.withColumn("member_key", member_key(F.col("member")))
    return classify(lookup_join(keyed, src, ["delivery_id", "member_key"], "inner"))


def classify(lines: DataFrame) -> DataFrame:
    """Evaluate the line rules on lines that know their source and whether its header is right."""
    joined = split_once(lines)
    parsed = parse_fields()
    is_data = (F.col("line_no") >= 2) & (F.col("text") != "")
    reason = (
        F.when((F.col("line_no") == 1) & ~F.col("header_ok"), F.lit("header"))
        .when(F.col("header_ok") & F.col("is_data") & (F.col("n_fields") != len(LAYOUT_NAMES)), F.lit("field_count"))
        .when(F.col("header_ok") & F.col("is_data") & ~F.col("valid"), F.lit("bad_number"))
    )
    return (
        joined.withColumns({"is_data": is_data, "n_fields": parsed["n_fields"], "valid": parsed["valid"]})
        .withColumn("reason", reason)
        .withColumns({name: parsed[name] for name in LAYOUT_NAMES})
    )


def accepted() -> Column:
    """Whether a line becomes a flight row: good header, data line, valid fields."""
    return F.col("header_ok") & F.col("is_data") & F.col("valid")


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Lines that become flight rows."""
    return classified.where(accepted())


def parsed_lines(classified: DataFrame) -> DataFrame:
    """What flight rows and quarantined lines need, to be written once.

    Other lines are left out, but for the first of each source, which shows
    that the source exists.  The text is kept only where it is quarantined.
    """
    return classified.where(accepted() | F.col("reason").isNotNull() | (F.col("line_no") == 1)).select(
        *LAYOUT_NAMES,
        "delivery_id",
        "member",
        "base_name",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        "header_ok",
        "is_data",
        "valid",
    )


def flight_rows(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight rows in layout order with their lineage columns."""
    return accepted_rows(classified).select(
        *LAYOUT_NAMES,
        F.col("base_name").alias("source_file"),
        "line_no",
        "delivery_id",
        *extra,
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines set aside with their reason, text exactly as stored."""
    return classified.where(F.col("reason").isNotNull()).select(
        "delivery_id",
        "member",
        F.col("base_name").alias("source_file"),
        "line_no",
        "line",
        "reason",
    )


def source_report(classified: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: choice, header check and counts of data and valid lines.

    The counts are one grouped aggregate over the lines, partially
    aggregated before the shuffle, so one very large file does not load a
    single task.
    """
    counts = classified.groupBy("delivery_id", "member_key").agg(
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("is_data") & F.col("valid")).alias("_valid"),
    )
    report = sources.join(counts, ["delivery_id", "member_key"], "left").fillna(
        0, subset=["data_lines", "_valid"]
    )
    valid = F.when(F.col("header_ok"), F.col("_valid")).otherwise(F.lit(0))
    return report.select(
        "delivery_id",
        "member",
        "base_name",
        "form",
        "chosen",
        "header_ok",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        valid.cast("bigint").alias("valid_lines"),
        F.when(F.col("header_ok"), F.col("data_lines") - valid).otherwise(F.lit(0)).cast("bigint").alias(
            "malformed_lines"
        ),
    )
