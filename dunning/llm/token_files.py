"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of a range of documents, in ascending document order:

    magic "PFOR1"
    blocks   each: ids minus the block's minimum, packed at one width; then
             the exceptions (positions as uint16, values as uint32)
    index    numpy arrays: first byte, minimum, width and number of
             exceptions of each block, and id and first token of each document
    footer   byte where the index starts and its length (two uint64)

The width of a block covers a chosen share of its values; larger ones are
exceptions. The index lets a reader fetch one block, or one document.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.llm.pieces import PieceMemo
from dunning.llm.tables import new_folder, stored
from dunning.llm.text import row_slices

MAGIC = b"PFOR1"
BLOCK = 8192
#: Share of a block's values that its width covers.
COVERED = 0.99
#: Text bytes that one file is planned to hold.
FILE_BYTES = 24 << 20
#: Pieces of text whose ids a process remembers before it forgets old ones.
KEPT_PIECES = 500_000


def pack_block(ids: np.ndarray, covered: float = COVERED) -> tuple[bytes, int, int, int]:
    """One block's bytes, minimum, width and number of exceptions."""
    low = int(ids.min())
    rest = (ids - low).astype(np.uint32)
    edge = int(np.partition(rest, k := min(len(rest) - 1, int(covered * len(rest))))[k])
    width = edge.bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    kept = rest.copy()
    kept[over] = 0
    size = 16 if width <= 16 else 32
    bits = np.unpackbits(kept.astype(f">u{size // 8}").view(np.uint8).reshape(len(rest), -1), axis=1)[:, size - width:]
    return np.packbits(bits).tobytes() + over.astype("<u2").tobytes() + rest[over].astype("<u4").tobytes(), low, width, len(over)


def unpack_block(data: bytes, n: int, low: int, width: int, exceptions: int) -> np.ndarray:
    """The ids that `pack_block` packed."""
    packed = (n * width + 7) // 8
    size = 16 if width <= 16 else 32
    bits = np.zeros((n, size), np.uint8)
    bits[:, size - width:] = np.unpackbits(np.frombuffer(data, np.uint8, packed), count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(f">u{size // 8}").reshape(n).astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, packed)
    ids[places] = np.frombuffer(data, "<u4", exceptions, packed + 2 * exceptions)
    return ids + np.uint32(low)


class FileWriter:
    """Writes one file; it appears under its name only when it is complete."""

    def __init__(self, uri: str):
        self._fs, self._path = fs.FileSystem.from_uri(uri)
        self._temporary = f"{self._path}.{uuid.uuid4().hex}.partial"
        self._out = self._fs.open_output_stream(self._temporary)
        self._out.write(MAGIC)
        self._at, self._waiting, self._n = len(MAGIC), [], 0
        self._blocks: list[tuple[int, int, int, int, int]] = []
        self._docs: list[tuple[int | None, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document's ids."""
        self._docs.append((doc_id, self.tokens))
        self.tokens += len(ids)
        self._waiting.append(ids)
        self._n += len(ids)
        if self._n >= 32 * BLOCK:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, np.uint32)
        whole = len(ids) if last else len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            part = ids[i:min(i + BLOCK, whole)]
            data, low, width, exceptions = pack_block(part)
            self._blocks.append((self._at, len(part), low, width, exceptions))
            self._out.write(data)
            self._at += len(data)
        self._waiting, self._n = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        """Write what waits, the index and the footer, and publish the file."""
        self._flush(True)
        index = io.BytesIO()
        np.savez(index, blocks=np.array(self._blocks, np.int64).reshape(-1, 5),
                 doc_ids=np.array([d or 0 for d, _ in self._docs], np.int64),
                 without_id=np.array([d is None for d, _ in self._docs], bool),
                 first_tokens=np.array([t for _, t in self._docs], np.int64))
        self._out.write(index.getvalue())
        self._out.write(np.array([self._at, len(index.getvalue())], "<u8").tobytes())
        self._out.close()
        self._fs.move(self._temporary, self._path)


def read_file(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file and their ids, in order."""
    where, path = fs.FileSystem.from_uri(uri)
    with where.open_input_file(path) as data:
        size = data.size()
        at, length = np.frombuffer(data.read_at(16, size - 16), "<u8").tolist()
        index = np.load(io.BytesIO(data.read_at(length, at)))
        blocks = index["blocks"].tolist()
        ends = [b[0] for b in blocks[1:]] + [at]
        firsts = index["first_tokens"]
        total = sum(b[1] for b in blocks)
        stops = np.append(firsts[1:], total)
        ready, begins, k = np.zeros(0, np.uint32), 0, 0
        for doc, no_id, first, stop in zip(index["doc_ids"].tolist(), index["without_id"].tolist(), firsts.tolist(), stops.tolist(), strict=True):
            if begins + len(ready) < stop:
                parts = [ready[first - begins:]]
                begins = first
                have = begins + len(parts[0])
                while have < stop or (k < len(blocks) and have < first + 32 * BLOCK):
                    start, n, low, width, exceptions = blocks[k]
                    parts.append(unpack_block(data.read_at(ends[k] - start, start), n, low, width, exceptions))
                    have += n
                    k += 1
                ready = np.concatenate(parts)
            yield (None if no_id else doc), ready[first - begins:stop - begins]


class PieceEncoder:
    """Ids of pieces of text, as little-endian unsigned 32-bit integers.

    Pieces whose only space is their first character are encoded as one text,
    which is faster. Each starts with the one token in it that opens with a
    space, so the ids are parted there.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token[:1] == "\u0120"]] = True  # how byte-level vocabularies write a space

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        joint = [p.rfind(" ") == 0 for p in pieces]
        data = b"".join(self._encode(["".join(compress(pieces, joint))]))
        starts = (4 * np.flatnonzero(self._opens[np.frombuffer(data, "<u4")])).tolist()
        parted = map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))
        others = iter(self._encode([p for p, j in zip(pieces, joint, strict=True) if not j]))
        return [next(parted if j else others) for j in joint]


_memos: dict[str, PieceMemo] = {}


def _memo(path: str) -> PieceMemo:
    if path not in _memos:
        _memos[path] = PieceMemo(PieceEncoder(path), KEPT_PIECES)
    return _memos[path]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every whole ``text`` and write the ids under ``folder`` in ascending ``doc_id`` order.

    ``end_id`` closes each document, so a null or empty text is that id alone.
    Rows without ``doc_id`` come first; repeated ids keep all their rows. The
    tokenizer must split texts as `pieces` expects, which byte-level ones do.
    Returns one row per file: ``file`` (its place in the order), ``uri``,
    ``tokens`` and ``start`` (ids in the files before it). Only text is
    shuffled, once, by ranges of ``doc_id``, with ranges of hashes where many
    rows share an id; a task that is run again writes the same file again.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text", "xxhash64(text) h")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = F.col("doc_id").asc_nulls_first(), F.col("h").asc()
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, out, file = _memo(tokenizer_path), None, TaskContext.get().partitionId()
        uri = f"{folder}/part-{file:06d}.pfor"
        for batch in batches:
            for part in row_slices(batch, "text"):
                out = out or FileWriter(uri)
                encoded = memo([t or "" for t in part.column("text").to_pylist()])
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    out.add(doc, np.frombuffer(b"".join([*ids, np.uint32(end_id).tobytes()]), "<u4"))
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([file], pa.int32()), pa.array([uri]), pa.array([out.tokens], pa.int64())], ["file", "uri", "tokens"])

    files = stored(rows.repartitionByRange(total // file_bytes + 1, *order).sortWithinPartitions(*order, "text").select("doc_id", "text")
                   .mapInArrow(write, "file int, uri string, tokens long"), "token-file-list")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    ``start`` counts the ids of all documents before it, and the checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist(), strict=True):
                docs, starts, counts, sums = [], [], [], []
                for doc, ids in read_file(uri):
                    docs.append(doc)
                    starts.append(start)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (docs, starts, counts, sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = files.select("file", "uri", "start")
    return listed.repartitionById(max(1, listed.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` to files in the shared folder, and read those back."""
    return read_token_files(write_token_files(docs, tokenizer_path, new_folder(docs, "token-files"), end_id))
