"""Flight files on disk -- plain, bzip2 and zipped -- read back as the same rows."""

import bz2
import os
import zipfile

from pyspark.sql import functions as F

from delaycast.layout import HEADER_LINE
from delaycast.sources.files import list_flight_files, read_flight_files, text_lines, zip_lines, zip_members

# Made-up flight lines for the test.
GOOD = [
    "2017,1,10,2,1347,1345,1439,1442,H4,6975,N17005QU,52,57,40,-3,2,AAA,BBB,300,5,7,0,NA,0,NA,NA,NA,NA,NA",
    "2017,1,11,3,900,905,1010,1015,X2,12,N1,70,70,50,-5,-5,BBB,CCC,400,5,15,0,,0,,,,,",
    "2017,1,12,4,NA,2400,NA,30,X2,13,0,NA,90,NA,NA,NA,CCC,AAA,500,NA,NA,1,B,0,NA,NA,NA,NA,NA",
]
BAD = [
    "2017,1,13,5,12a,1200,1300,1310,X2,14,N2,60,70,50,0,0,AAA,CCC,200,5,5,0,NA,0,NA,NA,NA,NA,NA",
    "junk line without commas",
]


def _text(lines, crlf=False):
    end = "\r\n" if crlf else "\n"
    return end.join([HEADER_LINE] + lines) + end


def _rows(result):
    return sorted(
        tuple(r)[:-1]
        for r in result.flights.drop("delivery_id").withColumn("d", F.lit(0)).collect()
    )


def test_plain_bz2_and_zip_read_alike(spark, scratch):
    plain = os.path.join(scratch, "plain")
    packed = os.path.join(scratch, "packed")
    zipped = os.path.join(scratch, "zipped")
    for d in (plain, packed, zipped):
        os.makedirs(d)
    with open(os.path.join(plain, "f_01.csv"), "w") as f:
        f.write(_text(GOOD[:2] + BAD))
    with open(os.path.join(plain, "f_02.csv"), "w") as f:
        f.write(_text(GOOD[2:], crlf=True))
    with open(os.path.join(packed, "f_01.csv.bz2"), "wb") as f:
        f.write(bz2.compress(_text(GOOD[:2] + BAD).encode()))
    with open(os.path.join(packed, "f_02.csv.bz2"), "wb") as f:
        f.write(bz2.compress(_text(GOOD[2:], crlf=True).encode()))
    with zipfile.ZipFile(os.path.join(zipped, "drop.zip"), "w") as z:
        z.writestr("f_01.csv.bz2", bz2.compress(_text(GOOD[:2] + BAD).encode()))
        z.writestr("f_02.csv", _text(GOOD[2:], crlf=True))
        z.writestr("readme.txt", "notes\nnot a flight file\n")
    results = [read_flight_files(spark, d) for d in (plain, packed, zipped)]
    rows = [_rows(r) for r in results]
    assert len(rows[0]) == 3
    assert rows[0] == rows[1] == rows[2]
    reasons = sorted(r["reason"] for r in results[2].quarantine.collect())
    assert reasons == ["bad_number", "field_count"]


def test_one_form_per_name_in_a_directory(spark, scratch):
    with open(os.path.join(scratch, "g.csv"), "w") as f:
        f.write(_text(GOOD[:1]))
    with open(os.path.join(scratch, "g.csv.bz2"), "wb") as f:
        f.write(bz2.compress(_text(GOOD[:2]).encode()))
    with zipfile.ZipFile(os.path.join(scratch, "g.zip"), "w") as z:
        z.writestr("g.csv", _text(GOOD))
    result = read_flight_files(spark, scratch)
    assert result.flights.count() == 3
    chosen = result.sources.where("chosen").select("form").collect()
    assert [r["form"] for r in chosen] == ["zip"]


def test_bad_header_file_yields_nothing(spark, scratch):
    swapped = HEADER_LINE.replace("ArrTime", "XX").replace("SecurityDelay", "ArrTime").replace("XX", "SecurityDelay")
    with open(os.path.join(scratch, "h.csv"), "w") as f:
        f.write("\n".join([swapped] + GOOD) + "\n")
    result = read_flight_files(spark, scratch)
    assert result.flights.count() == 0
    assert [r["reason"] for r in result.quarantine.collect()] == ["header"]


def test_line_numbers_exact_across_splits(spark, scratch):
    template = GOOD[0].split(",")
    lines = []
    for i in range(1, 30001):
        fields = list(template)
        fields[9] = str(i)
        lines.append(",".join(fields))
    with open(os.path.join(scratch, "long.csv"), "w") as f:
        f.write(_text(lines, crlf=True))
    with open(os.path.join(scratch, "long2.csv.bz2"), "wb") as f:
        f.write(bz2.compress(_text(lines).encode()))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_flight_files(spark, scratch).flights.select("source_file", "line_no", "FlightNum").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 60000
    assert all(r["line_no"] == r["FlightNum"] + 1 for r in rows)


def test_names_with_spaces_and_percent_signs_keep_their_lines(spark, scratch):
    for name in ("f 01.csv", "f%2002.csv", "f_03.csv"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(_text(GOOD))
    assert read_flight_files(spark, scratch).flights.count() == 3 * len(GOOD)


def test_line_numbers_hold_when_files_are_split_anew(spark, scratch):
    with open(os.path.join(scratch, "long.csv"), "w") as f:
        f.writelines(f"line {k}\n" for k in range(1, 100_001))
    manifest = list_flight_files(spark, scratch)
    setting = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(setting, 3)
        lines = text_lines(spark, manifest)
        spark.conf.set(setting, 7)
        assert lines.where(F.concat(F.lit("line "), "line_no") == F.col("line")).count() == 100_000
    finally:
        spark.conf.unset(setting)


def test_each_zip_member_has_a_task_of_its_own(spark, scratch):
    with zipfile.ZipFile(os.path.join(scratch, "many.zip"), "w") as z:
        for k in range(20):
            z.writestr(f"2017/{k % 19}.csv", "".join(f"{k},{i}\n" for i in range(k)))
    manifest = list_flight_files(spark, scratch)
    spread = zip_members(spark, manifest).groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in spread] == [1] * 20
    lines = sorted((r.line, r.line_no) for r in zip_lines(spark, manifest).collect())
    assert lines == sorted((f"{k},{i}", i + 1) for k in range(20) for i in range(k))
