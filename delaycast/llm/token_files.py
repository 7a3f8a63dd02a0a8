"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of whole documents one after another, cut into blocks of
``BLOCK`` ids.  From each id its block's minimum is subtracted, and the rest is
packed at one width per block.  The width is the percentile of the ids' own
widths that makes the block smallest; wider ids are outliers, kept with their
places in a list after the packed part.  The footer has the start of every
block, so any range of ids can be read alone, and the documents with their
numbers of ids.

    file    = block*  block starts (u64 each)  documents (Arrow stream)  tail
    block   = ids (u16)  width (u8)  outliers (u16)  minimum (u32)
              packed ids  outliers' places (u16 each)  outliers (u32 each)
    tail    = offset of block starts (u64)  of documents (u64)  ids (u64)  b"PFR1"
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.rows import written
from delaycast.llm.texts import WHITE, slices, text_bytes

BLOCK = 4096
HEAD = "<HBHI"
TAIL = "<QQQ4s"
MAGIC = b"PFR1"
# Bits that an outlier takes: its place and its value.
OUTLIER_BITS = 48
# Texts are tokenized in slices of this many bytes; each word of a slice is tokenized once.
TEXT_BYTES = 16 << 20
# Where tokens are only counted, between stages that need memory too, slices are smaller.
COUNTED_BYTES = 4 << 20
# Words tokenized as one text.
JOINED_WORDS = 50
# Texts given to the tokenizer at a time; what it returns is much larger than the ids in it.
ENCODED_TEXTS = 256
# Ids read at a time.
READ_IDS = 1 << 20


def storage(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI, for use in any worker."""
    if uri.startswith("file:") or uri.startswith("/"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` ids."""
    low = ids.min()
    rest = (ids - low).astype(np.uint32)
    widths = np.frexp(rest.astype(np.float64))[1]
    at_width = np.bincount(widths, minlength=33)
    wider = len(ids) - np.cumsum(at_width)
    width = int(np.argmin(np.arange(33) * len(ids) + wider * OUTLIER_BITS))
    places = np.flatnonzero(widths > width).astype("<u2")
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width :]
    head = struct.pack(HEAD, len(ids), width, len(places), int(low))
    return b"".join((head, np.packbits(bits).tobytes(), places.tobytes(), rest[places].astype("<u4").tobytes()))


def unpack_block(block: bytes) -> np.ndarray:
    count, width, outliers, low = struct.unpack_from(HEAD, block)
    packed = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    raw = np.frombuffer(block, np.uint8, packed, struct.calcsize(HEAD))
    bits[:, 32 - width :] = np.unpackbits(raw, count=count * width).reshape(count, width)
    ids = np.packbits(bits).view(">u4").astype(np.uint32)
    places = np.frombuffer(block, "<u2", outliers, struct.calcsize(HEAD) + packed)
    ids[places] = np.frombuffer(block, "<u4", outliers, struct.calcsize(HEAD) + packed + 2 * outliers)
    return ids + np.uint32(low)


class TokenWriter:
    """Writes one file; ids arrive in order, in parts of any length."""

    def __init__(self, stream, id_type: pa.DataType):
        self.stream, self.id_type = stream, id_type
        self.starts: list[int] = []
        self.docs: list[pa.RecordBatch] = []
        self.at = self.total = 0
        self.waiting = np.zeros(0, np.uint32)

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def _put_blocks(self, ids: np.ndarray) -> None:
        for k in range(0, len(ids), BLOCK):
            self.starts.append(self.at)
            self._put(pack_block(ids[k : k + BLOCK]))

    def add(self, doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(pa.record_batch([doc_ids.cast(self.id_type), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"]))
        self.total += len(ids)
        ids = np.concatenate([self.waiting, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._put_blocks(ids[:whole])
        self.waiting = ids[whole:].copy()

    def close(self) -> None:
        self._put_blocks(self.waiting)
        blocks_at = self.at
        self._put(np.array(self.starts, "<u8").tobytes())
        docs_at = self.at
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.docs[0].schema) as out:
            for batch in self.docs:
                out.write_batch(batch)
        self._put(sink.getvalue().to_pybytes())
        self._put(struct.pack(TAIL, blocks_at, docs_at, self.total, MAGIC))


class TokenReader:
    """Reads any range of ids of one file."""

    def __init__(self, stream, size: int):
        self.stream = stream
        self.blocks_at, self.docs_at, self.total, magic = struct.unpack(TAIL, self._get(size - struct.calcsize(TAIL), size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.starts = np.append(np.frombuffer(self._get(self.blocks_at, self.docs_at), "<u8"), np.uint64(self.blocks_at))
        self.docs = pa.ipc.open_stream(self._get(self.docs_at, size - struct.calcsize(TAIL))).read_all().combine_chunks()

    def _get(self, start: int, end: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(end - start)

    def ids(self, start: int, end: int) -> np.ndarray:
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-end // BLOCK)
        at = self.starts[first : last + 1].astype(np.int64)
        data = self._get(int(at[0]), int(at[-1]))
        ids = np.concatenate([unpack_block(data[a:b]) for a, b in zip(at[:-1] - at[0], at[1:] - at[0])])
        return ids[start - first * BLOCK : end - first * BLOCK]


def word_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a text may be cut without changing its byte-level tokens.

    Such tokens hold white space only at their front, so a cut before a run of
    white space is safe.  Where the character before it could be white space
    outside ASCII, there is no cut.
    """
    at = np.flatnonzero(WHITE[data])
    at = at[at > 0]
    one = data[at - 1]
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    ascii_end = (one > 0x20) & (one < 0x80)
    two_bytes = (one >= 0x80) & (two >= 0xC3) & (two < 0xE0)
    three_bytes = (one >= 0x80) & (two >= 0x80) & (two < 0xC0) & ((three == 0xE0) | (three >= 0xE4) & (three < 0xF0))
    cut = np.zeros(len(data) + 1, bool)
    cut[at[ascii_end | two_bytes | three_bytes]] = True
    cut[bounds] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Whole texts to ids, tokenizing each word of a batch once."""

    def __init__(self, tokenizer: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end_id = end_id
        # Bytes of text that each id stands for; a byte-level token has one character for each.
        sizes = {k: len(token) for token, k in self.tokenizer.get_vocab().items()}
        sizes |= {k: len(token.content.encode()) for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.id_bytes = np.zeros(max(sizes) + 1, np.int64)
        self.id_bytes[list(sizes)] = list(sizes.values())

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        flat, counts = array("I"), []
        for k in range(0, len(texts), ENCODED_TEXTS):
            for found in self.tokenizer.encode_batch_fast(texts[k : k + ENCODED_TEXTS], add_special_tokens=False):
                ids = found.ids
                flat.extend(ids)
                counts.append(len(ids))
        return np.array(flat, np.uint32), counts

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words and then the end id; and for each of these where its ids start and how many it has.

        Words with white space only at their front are tokenized many at a time,
        which is faster and gives the same ids.
        """
        texts = words.to_numpy(zero_copy_only=False).tolist()
        joins = np.array([w[0] in " \n\t\r\v\f" and ("!" <= w[-1] <= "~" or w[-1].isalnum()) for w in texts], bool)
        plain, other = np.flatnonzero(joins), np.flatnonzero(~joins)
        runs = ["".join(texts[i] for i in plain[k : k + JOINED_WORDS].tolist()) for k in range(0, len(plain), JOINED_WORDS)]
        ids, _ = self._ids(runs)
        more, counts = self._ids([texts[i] for i in other.tolist()])
        word_bytes = np.diff(text_bytes(words)[1])
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(word_bytes[plain])) + 1
        lengths = np.ones(len(texts) + 1, np.int64)
        lengths[plain] = np.diff(ends, prepend=0)
        lengths[other] = counts
        order = np.concatenate([plain, other, [len(texts)]])
        firsts = np.zeros_like(lengths)
        firsts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate([ids, more, np.array([self.end_id], np.uint32)]), firsts, lengths

    def _coded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``_words`` returns, then which of these words follow each other in the texts, up to which of them
        there are how many ids, and where each text ends."""
        data, bounds = text_bytes(texts)
        cuts = word_cuts(data, bounds)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = parts.dictionary_encode()
        flat, firsts, lengths = self._words(coded.dictionary)
        ends = np.searchsorted(cuts, bounds[1:])
        order = np.insert(coded.indices.to_numpy(), ends, len(lengths) - 1)
        upto = np.concatenate([[0], np.cumsum(lengths[order])])
        return flat, firsts, lengths, order, upto, upto[ends + np.arange(1, len(ends) + 1)]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text, with the end id; the ids themselves are never put in order."""
        return np.diff(self._coded(texts)[-1], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and the number of ids of each."""
        flat, firsts, lengths, order, upto, after = self._coded(texts)
        place = np.repeat((firsts[order] - upto[:-1]).astype(np.int32), lengths[order])
        place += np.arange(upto[-1], dtype=np.int32)
        return flat[place], np.diff(after, prepend=0)


def read_tokenizer(folder: str | None = None) -> str:
    """JSON text of the byte-level tokenizer in a folder, by default that named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``size`` of every document: its number of tokens, with one for an end mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, most=COUNTED_BYTES):
            encoder = encoder or TextEncoder(tokenizer, end_id=0)
            counts = encoder.counts(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, size long")


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        files, inner = storage(folder)
        name = f"{uuid.uuid4().hex}.tokens"  # a task that runs again writes a file of its own
        for batch in slices(batches, most=TEXT_BYTES):
            if writer is None:
                encoder = TextEncoder(tokenizer, end_id)
                files.create_dir(inner, recursive=True)
                stream = files.open_output_stream(f"{inner}/{name}")
                writer = TokenWriter(stream, batch.column("doc_id").type)
            ids, counts = encoder.encode(batch.column("text"))
            writer.add(batch.column("doc_id"), counts, ids)
        if writer is not None:
            writer.close()
            stream.close()
            rows = [[TaskContext.get().partitionId()], [f"{folder}/{name}"], [writer.total]]
            yield pa.record_batch([pa.array(r) for r in rows], ["part", "path", "n_tokens"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize all documents into files below ``folder``, in ascending order of doc_id.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  Returns one row
    per file: path, n_tokens, and first, the number of ids in the files before
    it.  Null texts count as empty; null ids come first; rows with equal ids
    stay next to each other, and may be spread over files.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
    files = written(ordered.mapInArrow(_write(folder, tokenizer, end_id), "part long, path string, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
            files, inner = storage(path)
            with files.open_input_file(inner) as stream:
                reader = TokenReader(stream, stream.size())
                ends = np.cumsum(reader.docs.column("n_tokens").to_numpy())
                low = start = 0
                while low < len(ends):
                    high = max(int(np.searchsorted(ends, start + READ_IDS, "right")), low + 1)
                    data = reader.ids(start, int(ends[high - 1])).astype("<u4").tobytes()
                    stops = np.concatenate([[start], ends[low:high]])
                    offsets = ((stops - start) * 4).astype(np.int64)
                    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                    doc_ids = reader.docs.column("doc_id").slice(low, high - low).combine_chunks()
                    starts, counts = pa.array(stops[:-1] + first), pa.array(np.diff(stops))
                    yield pa.record_batch([doc_ids, starts, counts, ids.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    low, start = high, int(ends[high - 1])


def read_token_files(files: DataFrame, doc_id_type: str = "long") -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens and ids (little-endian 32-bit integers)."""
    spread = files.select("path", "first").repartition(max(files.count(), 1))
    return spread.mapInArrow(_read, f"doc_id {doc_id_type}, start long, n_tokens long, ids binary")
