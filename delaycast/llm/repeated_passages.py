"""Passages that occur earlier in the corpus, found by suffix sorting.

A window is any run of ``length`` bytes.  Every window is named by the least
hash among the shorter runs in it, so equal windows share a name and
neighbouring windows mostly do.  Names that occur once are dismissed; the
stretches of text behind the others travel by name and are sorted in blocks:

* suffixes smaller than their successors are sorted directly,
* the order of all others follows from scanning buckets of equal first bytes,
* common prefixes of neighbours show which windows are equal.

Of equal windows all but the earliest go.  Work is reduced before each shuffle:
of equal texts only the first is searched, and of equal stretches in a batch
only the first travels.  A name that very many stretches share, as at the edges
of a common passage, is replaced by the hashes of the windows themselves, so no
group of stretches grows large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.rows import text_key, written
from delaycast.llm.texts import mixed, slices, text_bytes
from delaycast.operators.joins import lookup_join

# Windows named at a time.
STEP = 1 << 17
# Bytes of text for each group of names that is counted together.
GROUP_BYTES = 64 << 20
# Stretches that may share a name: this many, or this share of all.
CROWD = 2000
CROWD_SHARE = 1e-7
# Bytes of stretches sorted together.
BLOCK = 4 << 20
# A lookup table of up to this many bytes is broadcast.
BROADCAST_BYTES = 64 << 20
# Ends a stretch in a block; no UTF-8 text has this byte.
END = 255

# A document's place in the order of ids, and a checksum of id and text.
PLACE = ["place", "row"]
NAMED = "group int, known boolean, names binary, counts binary, rows binary, firsts binary"
FOUND = "row long, first int, crowded long"
STRETCHES = "name long, place long, row long, first int, last int, stretch binary"
REPEATS = "place long, row long, first int, last int"


def _sliding(values: np.ndarray, n: int, join: Callable) -> np.ndarray:
    """Joins each n neighbouring values, doubling the number joined with each step."""
    size = 1
    while size * 2 <= n:
        values = join(values[:-size], values[size:])
        size *= 2
    return values if size == n else join(values[: len(values) - n + size], values[n - size :])


def _hash_join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a ^ (a >> np.uint64(29))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out += b
    return out


def window_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the bytes: its name, the hash of the window, and whether its first run gave the name."""
    short = length // 2
    hashes = mixed(_sliding(mixed(data), short, _hash_join))
    names = _sliding(hashes, length - short + 1, np.minimum)
    return names, mixed(_hash_join(hashes[: len(names)], hashes[length - short :])), hashes[: len(names)] == names


def _steps(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The bytes of ``STEP`` windows at a time, and where they start."""
    for low in range(0, len(data) - length + 1, STEP):
        yield low, data[low : low + STEP + length - 1]


def stretches(data: np.ndarray, bounds: np.ndarray, length: int, groups: int) -> tuple[np.ndarray, ...]:
    """Name, first window and end of each longest run of windows with one name within a text.

    The last array says whether what gave the name occurs more than once in the
    run, as in text that repeats itself.  Names are counted in groups: the upper
    half of a name is its group's number.
    """
    edges, again, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    before, led = None, np.zeros(1, bool)
    n = np.uint64(groups)
    for low, part in _steps(data, length):
        names, _, leads = window_names(part, length)
        changed = np.diff(names, prepend=names[:1] if before is None else before) != 0
        changes = np.flatnonzero(changed)
        again.append(np.flatnonzero(~changed & np.append(led, leads[:-1])) + low)
        here = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, low + len(names))] - low
        at = np.union1d(changes, here)
        before, led = names[-1:], leads[-1:]
        edges.append(at + low)
        found.append(names[at])
    first, names = np.concatenate(edges), np.concatenate(found)
    ends = bounds[np.searchsorted(bounds, first, "right")] - length + 1
    last = np.minimum(np.append(first[1:], len(data)), ends)
    names = names % n << np.uint64(32) | names // n & np.uint64(0xFFFFFFFF)
    inside = last > first
    names, first, last = names[inside], first[inside], last[inside]
    again = np.concatenate(again)
    return names, first, last, np.searchsorted(again, last) > np.searchsorted(again, first, "right")


def _join_bytes(parts: list[np.ndarray]) -> list[bytes]:
    return [p.tobytes() for p in parts]


def _named(length: int, groups: int):
    """The distinct names of each batch by group, and the stretches whose names repeat within the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            names, first, _, periodic = stretches(data, bounds, length, groups)
            if not len(names):
                continue
            text = np.searchsorted(bounds, first, "right") - 1
            rows = batch.column("row").to_numpy()[text]
            first = (first - bounds[text]).astype(np.int32)
            distinct, one, which = np.unique(names, return_index=True, return_inverse=True)
            counts = np.bincount(which, 1 + periodic)
            cuts = np.flatnonzero(np.diff(distinct >> np.uint64(32), prepend=~distinct[:1]))
            group = (distinct[cuts] >> np.uint64(32)).astype(np.int32)
            short = distinct.astype(np.uint32), counts.astype(np.uint32), rows[one], first[one]
            columns = [_join_bytes(np.split(c, cuts[1:])) for c in short]
            repeated = counts[which] > 1
            for column, known in zip(columns, (b"", b"", rows[repeated].tobytes(), first[repeated].tobytes())):
                column.append(known)
            # Where they go doesn't matter, so they go where little else does.
            group = np.append(group, np.int32(rows[0] % groups))
            known = np.arange(len(group)) == len(group) - 1
            yield pa.record_batch(
                [pa.array(group), pa.array(known), *(pa.array(c, pa.binary()) for c in columns)],
                ["group", "known", "names", "counts", "rows", "firsts"],
            )

    return run


def _repeated(crowd: int):
    """Stretches whose name occurs more than once, and the names of crowds."""

    def run(table: pa.Table) -> pa.Table:
        def values(part: pa.Table, column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(part.column(column).to_pylist()), kind)

        known = table.filter(pc.field("known"))
        table = table.filter(~pc.field("known"))
        names, counts = values(table, "names", np.uint32), values(table, "counts", np.uint32)
        distinct, which = np.unique(names, return_inverse=True)
        total = np.bincount(which, counts, len(distinct))
        found = (counts == 1) & (total[which] > 1)
        rows = np.concatenate([values(table, "rows", np.int64)[found], values(known, "rows", np.int64)])
        first = np.concatenate([values(table, "firsts", np.int32)[found], values(known, "firsts", np.int32)])
        crowded = distinct[total > crowd].astype(np.int64)
        if len(crowded):
            crowded |= table.column("group")[0].as_py() << 32
        none = pa.nulls(len(crowded))
        return pa.table(
            {
                "row": pa.concat_arrays([pa.array(rows), none.cast(pa.int64())]),
                "first": pa.concat_arrays([pa.array(first), none.cast(pa.int32())]),
                "crowded": pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(crowded)]),
            }
        )

    return run


def _one_by_one(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of some stretches, each with its own hash."""
    sizes = last - first
    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    hashes = [np.zeros(0, np.uint64)]
    for low, part in _steps(data, length):
        here = at[np.searchsorted(at, low) : np.searchsorted(at, low + STEP)] - low
        if len(here):
            hashes.append(window_names(part, length)[1][here])
    return np.concatenate(hashes), at


def _cut(length: int, groups: int, crowded: np.ndarray):
    """The bytes of chosen stretches.  Of equal ones in a batch only the earliest travels; the others are repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            names, first, last, _ = stretches(data, bounds, length, groups)
            lists = batch.column("firsts")
            chosen = np.repeat(bounds[:-1], pc.list_value_length(lists).to_numpy()) + lists.flatten().to_numpy()
            wanted = np.isin(first, chosen)
            names, first, last = names[wanted], first[wanted], last[wanted]
            crowd = np.isin(names, crowded)
            if crowd.any():
                hashes, at = _one_by_one(data, first[crowd], last[crowd], length)
                names, first, last = (np.concatenate([a[~crowd], b]) for a, b in ((names, hashes), (first, at), (last, at + 1)))
            parts = pa.array([data[a:b].tobytes() for a, b in zip(first.tolist(), (last + length - 1).tolist())], pa.binary())
            text = np.searchsorted(bounds, first, "right") - 1
            place, row = (batch.column(c).to_numpy()[text] for c in PLACE)
            first, last = first - bounds[text], last - bounds[text]
            code = parts.dictionary_encode().indices.to_numpy()
            order = np.lexsort((first, row, place, code))
            start = np.searchsorted(code[order], code[order])
            earliest = np.zeros(len(order), np.int64)
            earliest[order] = order[start]
            travels = earliest == np.arange(len(order))
            # A row that occurs twice is one document: its stretches don't repeat each other.
            same = (place == place[earliest]) & (row == row[earliest]) & (first == first[earliest])
            out = pa.record_batch(
                [
                    pa.array(np.where(travels, names.view(np.int64), row)), pa.array(place), pa.array(row),
                    pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                    pc.if_else(pa.array(travels), parts, pa.scalar(None, pa.binary())),
                ],
                ["name", *PLACE, "first", "last", "stretch"],
            )
            yield out.filter(pa.array(travels | ~same))

    return run


def suffix_order(text: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Sorts the suffixes that start at marked windows by their first ``length`` bytes, in two stages.

    Further suffixes may be among the result: those that the order of marked
    ones follows from.  Every window ends before the next ``END``.
    """
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[changes] < text[changes + 1], True)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], changes, [len(text) - 1]])))
    # First stage: suffixes smaller than their successors, up to the first after the last window.
    direct = np.flatnonzero(smaller)
    last = np.flatnonzero(windows & ~np.append(windows[1:], False))
    needed = windows.copy()
    needed[direct[np.searchsorted(direct, last)]] = True
    direct = direct[needed[direct]]
    padded = np.append(text, np.full(length, END, np.uint8))
    starts = np.lib.stride_tricks.sliding_window_view(padded, length)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(starts).view(f"S{length}").ravel())]

    # Second stage: a suffix larger than its successor follows it in the order of its own bucket.
    first_bytes = text[direct]
    bounds = np.searchsorted(first_bytes, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered = []
    for byte in range(END):
        larger = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        bucket = []
        while len(larger):
            bucket.append(larger)
            larger = larger[(larger > 0) & (text[larger - 1] == byte)] - 1
        bucket = np.concatenate([*bucket, direct[bounds[byte] : bounds[byte + 1]]])
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        value = text[before]
        before, value = before[(value > byte) & (value < END)], value[(value > byte) & (value < END)]
        order = np.argsort(value, kind="stable")
        value = value[order]
        cuts = np.flatnonzero(np.diff(value)) + 1
        for part in np.split(before[order], cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)
        waiting[byte] = []
    return np.concatenate(ordered).astype(np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it."""
    padded = np.append(text, np.full(length, END, np.uint8))
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64).ravel()
    same = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + at] == words[order[same - 1] + at]]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out


def _block_repeats(block: pa.Table, length: int) -> pa.RecordBatch:
    """Windows of a block of stretches that occur earlier, as runs."""
    parts = block.column("stretch").to_pylist()
    place, row, first, last = (block.column(c).to_numpy() for c in (*PLACE, "first", "last"))
    text = np.frombuffer(bytes([END]).join([*parts, b""]), np.uint8)
    sizes = (last - first).astype(np.int64)
    starts = np.cumsum(sizes + length) - sizes - length
    windows = np.zeros(len(text) + 1, np.int8)
    windows[starts] += 1
    windows[starts + sizes] -= 1
    windows = np.cumsum(windows[:-1], dtype=np.int8).astype(bool)
    order = suffix_order(text, windows, length)
    order = order[windows[order]]
    groups = np.flatnonzero(~common_prefixes(text, order, length))

    by_age = np.lexsort((first, row, place))
    new = np.ones(len(by_age), bool)
    new[1:] = np.any([np.diff(c[by_age]) != 0 for c in (place, row, first)], axis=0)
    rank = np.zeros(len(by_age), np.int64)
    rank[by_age] = np.cumsum(new)
    part = np.searchsorted(starts, order, "right") - 1
    age = (rank[part] << 32) + order - starts[part]
    earliest = np.repeat(np.minimum.reduceat(age, groups), np.diff(np.append(groups, len(age))))
    repeats = np.sort(order[age != earliest])
    ends = np.flatnonzero(np.diff(repeats, append=-1) != 1)
    low, high = repeats[np.append(0, ends[:-1] + 1)] if len(ends) else repeats, repeats[ends] + 1
    part = np.searchsorted(starts, low, "right") - 1
    shift = first[part] - starts[part]
    columns = place[part], row[part], (low + shift).astype(np.int32), (high + shift).astype(np.int32)
    return pa.record_batch([pa.array(c) for c in columns], [*PLACE, "first", "last"])


def _repeats(length: int):
    """Sorts stretches in blocks of whole names; repeats found before pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            known = pc.is_null(batch.column("stretch"))
            yield batch.filter(known).select([*PLACE, "first", "last"])
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.nbytes
            if size >= BLOCK:
                block = pa.Table.from_batches(waiting).combine_chunks()
                names = block.column("name").to_numpy()
                whole = int(np.searchsorted(names, names[-1]))
                if whole:
                    yield _block_repeats(block.slice(0, whole), length)
                    waiting = block.slice(whole).to_batches()
                    size = sum(b.nbytes for b in waiting)
        if waiting:
            yield _block_repeats(pa.Table.from_batches(waiting), length)

    return run


def _kept(length: int):
    """Merges the repeated windows of each document, and leaves their bytes out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            spans, kept = [], []
            for k, (repeats, later) in enumerate(zip(batch.column("repeats").to_pylist(), batch.column("later").to_pylist())):
                text = data[bounds[k] : bounds[k + 1]]
                found: list[list[int]] = [[0, len(text)]] if later else []
                for low, high in sorted((r["first"], r["last"] + length - 1) for r in repeats or []):
                    if found and low <= found[-1][1]:
                        found[-1][1] = max(found[-1][1], high)
                    else:
                        found.append([low, high])
                edges = [0, *(x for span in found for x in span), len(text)]
                spans.append([{"start": a, "end": b} for a, b in found])
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "repeats", "kept"])

    return run


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Documents (``doc_id``, an integer, and ``text``) without passages that occur earlier.

    Every byte goes that lies in a run of ``length`` bytes which also starts
    earlier: in a document with a smaller id, or before that in the same one.
    Runs may overlap and don't cross documents.  Returns doc_id, n_bytes,
    repeats (the removed spans) and kept, the other bytes.

    Null texts count as empty, and a null id comes before all others.  Rows
    repeated in full are one document and all keep the same.  If different
    texts share an id, a checksum decides which is the earlier one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
        F.xxhash64("doc_id", "text").alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        text_key().alias("text_key"),
    )
    size = F.octet_length("text")
    equal = docs.groupBy("text_key").agg(F.min("place").alias("earliest"), F.count("*").alias("texts"), F.max(size).alias("size"))
    equal = written(equal, "equal-texts")
    total = equal.agg(F.sum("size")).first()[0] or 0
    shared = equal.where((F.col("texts") > 1) & (F.col("size") >= length)).select("text_key", "earliest")
    docs = lookup_join(docs, shared, "text_key").withColumn("later", F.coalesce(F.col("earliest") < F.col("place"), F.lit(False)))
    docs = docs.drop("text_key", "earliest")
    firsts = docs.where("NOT later").drop("later", "doc_id")

    groups = max(32, total // GROUP_BYTES)
    crowd = max(CROWD, int(total * CROWD_SHARE))
    named = firsts.select("row", "text").mapInArrow(_named(length, groups), NAMED)
    found = written(named.groupBy("group").applyInArrow(_repeated(crowd), FOUND), "shared-names")
    # At most as many names as crowds fit into all stretches.
    crowded = np.array([r.crowded for r in found.where("crowded IS NOT NULL").select("crowded").collect()], np.uint64)
    lists = written(found.where("row IS NOT NULL").groupBy("row").agg(F.collect_list("first").alias("firsts")), "shared-stretches")
    candidates = _checked_join(firsts, lists, "row", "inner", F.size("firsts") * 4 + 16)
    cut = candidates.mapInArrow(_cut(length, groups, crowded), STRETCHES)
    repeats = cut.repartition("name").sortWithinPartitions("name").mapInArrow(_repeats(length), REPEATS)
    each = F.collect_list(F.struct("first", "last")).alias("repeats")
    repeats = written(repeats.groupBy(PLACE).agg(each), "repeats")
    joined = _checked_join(docs, repeats, PLACE, "left", F.size("repeats") * 8 + 24)
    out = f"doc_id {id_type}, n_bytes long, repeats array<struct<start int, end int>>, kept binary"
    return joined.select("doc_id", "text", "repeats", "later").mapInArrow(_kept(length), out)


def _checked_join(docs: DataFrame, lists: DataFrame, on: str | list[str], how: str, row_bytes) -> DataFrame:
    """Joins documents to lists of places; the lists are broadcast only if they take few bytes.

    A key belongs to one document, so a shuffled join meets no hot key.
    """
    size = lists.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
    return docs.join(F.broadcast(lists) if size <= BROADCAST_BYTES else lists, on, how)
