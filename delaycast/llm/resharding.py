"""Moving a sharded corpus to other shards while moving as few bytes as possible.

The files of the corpus are its old shards, numbered in order of their paths.
From their sizes and the new shards' capacities a flow is solved: bytes that
stay in the shard of the same number cost nothing, all others their length.
Runs of rows (blocks) are moved whole; only where one transfer ends and the
next begins a block is dealt out row by row.  Shards that neither lose nor
gain anything keep their file, all others are written anew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.rows import written
from delaycast.operators.joins import lookup_join

BLOCK_ROWS = 1024
# Bytes that a row takes besides its text.
ROW_BYTES = 8


def row_size() -> Column:
    return (F.octet_length(F.coalesce("text", F.lit(""))) + ROW_BYTES).cast("long")


def capacities(old: Sequence[int], shards: int, slack: float) -> list[int]:
    """Equal capacities, but old shards within ``slack`` of theirs stay as they are."""
    total = sum(old)
    settled = {i: old[i] for i in range(min(len(old), shards)) if abs(old[i] * shards - total) <= slack * total}
    if len(settled) == shards < len(old):
        settled = {}  # the rest has to go somewhere
    rest, among = total - sum(settled.values()), shards - len(settled)
    cuts = [rest * k // among for k in range(among + 1)] if among else []
    equal = iter(sorted((b - a for a, b in zip(cuts, cuts[1:])), reverse=True))
    return [settled[i] if i in settled else next(equal) for i in range(shards)]


def heirs_first(sizes: dict[str, int]) -> list[str]:
    """Old shards in the order of the new ones that take their places; those that are dissolved come last.

    New shards are equally large, but for a byte that the first ones may have
    more, so most bytes stay if the largest old ones live on.
    """
    return sorted(sizes, key=lambda name: (-sizes[name], name))


def transfers(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int, int]]:
    """The cheapest flow from old sizes to new capacities with equal sums: (old shard, new shard, bytes).

    A shard keeps what fits its capacity; what it has beyond that must move
    anyway, and one move brings it to a shard with room.  So no flow moves less.
    """
    stay = [min(a, b) for a, b in zip(old, new)]
    flow = [(i, i, size) for i, size in enumerate(stay) if size]
    room = [[j, size - (stay[j] if j < len(stay) else 0)] for j, size in enumerate(new)]
    room = [r for r in room if r[1]]
    for i, size in enumerate(old):
        left = size - (stay[i] if i < len(stay) else 0)
        while left:
            moved = min(left, room[0][1])
            flow.append((i, room[0][0], moved))
            left -= moved
            room[0][1] -= moved
            if not room[0][1]:
                room.pop(0)
    return sorted(flow, key=lambda f: (f[0], f[1] != f[0], f[1]))


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the rows of split blocks to their shards, largest first, each to where most is missing."""
    for batch in batches:
        rows = []
        for sizes, before, cuts, targets in zip(*(batch.column(c).to_pylist() for c in ("sizes", "before", "cuts", "targets"))):
            edges = np.clip(np.array([0, *cuts]) - before, 0, sum(sizes))
            missing = np.diff(edges).astype(float)
            shard = np.zeros(len(sizes), np.int64)
            for k in np.argsort(-np.array(sizes), kind="stable"):
                to = int(missing.argmax())
                shard[k] = targets[to]
                missing[to] -= sizes[k]
            rows.append(shard.tolist())
        kept = [batch.column("file"), batch.column("block"), pa.array(rows, pa.list_(pa.int32()))]
        yield pa.record_batch(kept, ["file", "block", "shards"])


class Resharded(NamedTuple):
    files: DataFrame  # shard, path: where each new shard lies
    moved_bytes: int
    rewritten: list[int]  # shards with a new file


def reshard(docs: DataFrame, shards: int, folder: str, slack: float = 0.01) -> Resharded:
    """Bring a corpus read from Parquet files into ``shards`` shards of nearly equal bytes.

    ``docs`` must come straight from the files.  New files are written below
    ``folder``, one for each shard; old files are only read.  A null text has no
    bytes; equal rows are told apart by their places; an empty corpus has no
    files.  The driver holds one number for each old and new shard.
    """
    spark = docs.sparkSession
    number = "shard"
    while number in docs.columns:
        number = f"_{number}"
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    sized = docs.select(path.alias("path"), row.alias("row"), row_size().alias("size"))
    block = (F.col("row") / BLOCK_ROWS).cast("long").alias("block")
    listed = F.sort_array(F.collect_list(F.struct("row", "size")))["size"]
    blocks = written(
        sized.groupBy("path", block).agg(F.sum("size").alias("bytes"), listed.alias("sizes")), "shard-blocks"
    )
    totals = {r.path: r.bytes for r in blocks.groupBy("path").agg(F.sum("bytes").alias("bytes")).collect()}
    paths = heirs_first(totals)
    old = [totals[p] for p in paths]
    flow = transfers(old, capacities(old, shards, slack)) if old else []
    kept = {i for i, j, size in flow if i == j and size == old[i]}
    kept -= {j for i, j, _ in flow if i != j}

    plan = []
    for i, name in enumerate(paths):
        parts = [(j, size) for k, j, size in flow if k == i]
        if i not in kept:
            plan.append((name, np.cumsum([size for _, size in parts]).tolist(), [j for j, _ in parts]))
    plans = spark.createDataFrame(plan, "path string, cuts array<long>, targets array<int>")

    running = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    placed = blocks.withColumn("before", F.sum("bytes").over(running) - F.col("bytes"))
    placed = lookup_join(placed, plans, "path", "inner", lookup_rows=len(plan)).withColumn("file", F.xxhash64("path"))
    first = F.size(F.filter("cuts", lambda c: c <= F.col("before")))
    last = F.size(F.filter("cuts", lambda c: c < F.col("before") + F.col("bytes")))
    placed = placed.withColumns({"first": first, "last": last})
    whole = placed.where("first = last").select("file", "block", F.array(F.get("targets", "first")).alias("shards"))
    split = placed.where("first < last").select("file", "block", "sizes", "before", "cuts", "targets")
    split = split.mapInArrow(_dealt, "file long, block long, shards array<int>")
    moves = written(whole.unionByName(split), "shard-moves")

    named = docs.select("*", F.struct(F.xxhash64(path).alias("file"), row.alias("row")).alias(f"{number}_from"))
    at = named.select(F.struct(*docs.columns).alias("doc"), f"{number}_from.*").withColumn("block", block)
    at = lookup_join(at, moves, ["file", "block"], "inner")
    place = F.when(F.size("shards") == 1, 0).otherwise((F.col("row") % BLOCK_ROWS).cast("int"))
    at = at.withColumn("to", F.get("shards", place))
    dealt = at.repartitionById(shards, "to").sortWithinPartitions("to", "file", "row")
    out = dealt.select("doc.*", F.col("to").alias(number))
    out.write.option("maxRecordsPerFile", 0).partitionBy(number).parquet(folder)

    stay = spark.createDataFrame([(i, paths[i]) for i in sorted(kept)], "shard int, path string")
    if len(kept) < len(paths):
        new = spark.read.parquet(folder).select(F.col(number).cast("int").alias("shard"), path.alias("path")).distinct()
        stay = stay.unionByName(new)
    moved = sum(size for i, j, size in flow if i != j)
    return Resharded(stay, moved, sorted({j for _, j, _ in flow} - kept))


def read_shards(docs: DataFrame, files: DataFrame) -> DataFrame:
    """The documents of all shards, with ``shard`` and ``slot``, their place in the shard from 0 on.

    ``docs`` gives the columns; its own ones of these two names are left out.
    The number of files is that of the shards.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    found = {r.path: r.shard for r in files.collect()}
    if not found:
        return docs.limit(0).select(*own, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    rows = spark.read.schema(docs.schema).parquet(*found)
    named = F.create_map(*[F.lit(x) for pair in found.items() for x in pair])
    shard = F.element_at(named, F.col("_metadata.file_path")).alias("shard")
    return rows.select(*own, shard, F.col("_metadata.row_index").alias("slot"))
