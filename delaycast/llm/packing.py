"""Best-fit packing of documents into sequences of several permitted lengths.

A document longer than the longest sequence is cut into pieces that fill
sequences of their own and a rest.  Pieces are packed longest first: each
goes to the open sequence that it fills best, and if none has room, a new
sequence opens.  Which length to open is decided for all permitted lengths
together: every candidate plan opens the cheapest length from some minimum
on, each sequence is then cut down to the shortest length that holds its
contents, and the cheapest plan stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Pieces packed together; a task packs one such block after another.
BLOCK_PIECES = 100_000

SCHEMA = "sequence_id long, length int, used int, doc_ids array<{id}>, starts array<long>, sizes array<int>"


def sequence_cost(length: int) -> float:
    """Work for one sequence: a part for each token and one for each pair of tokens."""
    return length * (1 + length / 16384)


def best_fit(sizes: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes; returns each piece's bin and each bin's length."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    fitting = np.array(lengths)
    best = None
    for least in lengths:
        # The length that costs least for each token it holds, of those from `least` on.
        opened = {}
        for k, length in enumerate(lengths):
            opened[length] = min((x for x in lengths[k:] if x >= least), key=lambda x: (cost(x) / x, x))
        bins, used = _fill(sizes, order, fitting, opened)
        final = fitting[np.searchsorted(fitting, used)]
        total = sum(cost(int(x)) * n for x, n in zip(*np.unique(final, return_counts=True)))
        if best is None or total < best[0]:
            best = total, bins, final
    return best[1], best[2]


def _fill(sizes: np.ndarray, order: np.ndarray, lengths: np.ndarray, opened: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Best fit: open bins are kept by free room, and a bit set names the rooms in use."""
    by_room: list[list[int]] = [[] for _ in range(int(lengths[-1]) + 1)]
    rooms = 0
    bins = np.zeros(len(sizes), np.int64)
    used: list[int] = []
    smallest = lengths[np.searchsorted(lengths, sizes)].tolist()
    all_sizes = sizes.tolist()
    for i in order.tolist():
        size = all_sizes[i]
        fit = rooms >> size
        if fit:
            room = size + (fit & -fit).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = opened[smallest[i]], len(used)
            used.append(0)
        bins[i] = k
        used[k] += size
        if room > size:
            by_room[room - size].append(k)
            rooms |= 1 << (room - size)
    return bins, np.array(used, np.int64)


def _pieces(ids: pa.Array, sizes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, start and size of every piece, in blocks of bounded length."""
    counts = np.maximum(-(-sizes // longest), 1)
    ends = np.cumsum(counts)
    for low in range(0, int(ends[-1]) if len(ends) else 0, BLOCK_PIECES):
        piece = np.arange(low, min(low + BLOCK_PIECES, ends[-1]))
        row = np.searchsorted(ends, piece, "right")
        start = (piece - (ends[row] - counts[row])) * longest
        yield row, start, np.minimum(sizes[row] - start, longest)


def _pack(lengths: Sequence[int], cost: Callable[[int], float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        count = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            ids = pa.concat_arrays([w[0] for w in waiting])
            starts, sizes = (np.concatenate([w[k] for w in waiting]) for k in (1, 2))
            bins, final = best_fit(sizes, lengths, cost)
            order = np.argsort(bins, kind="stable")
            bounds = np.searchsorted(bins[order], np.arange(len(final) + 1)).astype(np.int32)
            listed = [ids.take(pa.array(order)), pa.array(starts[order]), pa.array(sizes[order].astype(np.int32))]
            used = np.add.reduceat(sizes[order], bounds[:-1]).astype(np.int32)
            out = pa.RecordBatch.from_arrays(
                [pa.array(next_id + np.arange(len(final))), pa.array(final.astype(np.int32)), pa.array(used)]
                + [pa.ListArray.from_arrays(pa.array(bounds), x) for x in listed],
                ["sequence_id", "length", "used", "doc_ids", "starts", "sizes"],
            )
            next_id += len(final)
            return out

        for batch in batches:
            ids, sizes = batch.column("doc_id"), batch.column("size").to_numpy()
            for row, start, size in _pieces(ids, sizes, max(lengths)):
                waiting.append((ids.take(pa.array(row)), start, size))
                count += len(row)
                if count >= BLOCK_PIECES:
                    yield packed()
                    waiting.clear()
                    count = 0
        if waiting:
            yield packed()

    return run


def pack(
    sizes: DataFrame, lengths: Sequence[int] = (512, 1024, 2048, 4096), cost: Callable[[int], float] = sequence_cost
) -> DataFrame:
    """Pack documents (``doc_id``, ``size`` in tokens of at least 1) into sequences.

    Returns one row per sequence: sequence_id, length (a permitted one), used,
    and the pieces in it as equally long lists doc_ids, starts (within the
    document) and sizes.  Every token of every document is in exactly one
    sequence, rows with equal or null ids included.  Each task packs what it
    reads, in blocks, so nothing is shuffled and memory is bounded.
    """
    kind = sizes.schema["doc_id"].dataType.simpleString()
    rows = sizes.selectExpr("doc_id", "greatest(coalesce(cast(size AS long), 1), 1) AS size")
    return rows.mapInArrow(_pack(tuple(lengths), cost), SCHEMA.format(id=kind))
