"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary of words.

Every Arrow batch's texts are cut into distinct words. An inverted index from
merge rank to the positions of the adjacent tokens that it joins then applies
all merges in rank order over many of those words at once, and each merge updates
only the pairs that its neighbours form.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import heapq
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dunning.llm.pieces import PieceMemo, Recent
from dunning.llm.text import row_slices

#: The pattern that splits a text before merging, as published with this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces, words and pairs of tokens that a process remembers before it forgets old ones.
KEPT = 250_000
#: Words whose merges are replayed together.
AT_ONCE = 50_000
#: Seconds without a text to encode after which a process gives that memory back.
IDLE_SECONDS = 5.0


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of words with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self._byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self._joined: dict[tuple[int, int], int] = {}

    def _join(self, a: int, b: int) -> int:
        """The rank of the token that ``a`` and ``b`` form, or -1."""
        rank = self._joined.get((a, b))
        if rank is None:
            if len(self._joined) > KEPT:
                self._joined.clear()
            rank = self._joined[a, b] = self.ranks.get(self.tokens[a] + self.tokens[b], -1)
        return rank

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers.

        The lowest rank present anywhere is always applied next, from left to
        right. Words don't touch each other, so each gets the same merges as
        if it were encoded alone.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words]).astype(np.int64)
        follows = np.arange(1, len(data) + 1)
        follows[ends[ends > 0] - 1] = -1
        precedes = np.arange(-1, len(data) - 1)
        precedes[np.append(0, ends)[:-1][np.diff(ends, prepend=0) > 0]] = -1
        token, after, before = self._bytes[data].tolist(), follows.tolist(), precedes.tolist()
        inner = np.flatnonzero(follows >= 0)
        first_ranks = self._byte_pairs[data[inner], data[inner + 1]]
        inner, first_ranks = inner[first_ranks >= 0], first_ranks[first_ranks >= 0]
        order = np.argsort(first_ranks, kind="stable")
        present, firsts = np.unique(first_ranks[order], return_index=True)
        index: dict[int, list[int]] = defaultdict(list)
        index.update(zip(present.tolist(), map(np.ndarray.tolist, np.split(inner[order], firsts[1:])), strict=False))
        join, known = self._join, self._joined
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            places = sorted(index.pop(rank, ()))
            for n, i in enumerate(places):
                k = after[i]
                if token[i] < 0 or k < 0 or (known.get((token[i], token[k])) or join(token[i], token[k])) != rank:
                    continue
                token[i], token[k] = rank, -1
                after[i] = right = after[k]
                lower = False
                if right >= 0:
                    before[right] = i
                    if (new := known.get((rank, token[right])) or join(rank, token[right])) >= 0:
                        if new not in index:
                            heapq.heappush(queue, new)
                        index[new].append(i)
                        lower = new <= rank
                if (left := before[i]) >= 0 and (new := known.get((token[left], rank)) or join(token[left], rank)) >= 0:
                    if new not in index:
                        heapq.heappush(queue, new)
                    index[new].append(left)
                    lower = lower or new <= rank
                if lower and n + 1 < len(places):  # the new pair goes first; the rest of this rank waits
                    if rank not in index:
                        heapq.heappush(queue, rank)
                    index[rank] += places[n + 1:]
                    break
        final = np.array(token, np.int64)
        last = np.cumsum(final >= 0)  # a merged token stands at its first byte
        ids, stops = final[final >= 0].astype("<u4").tobytes(), (4 * np.where(ends > 0, last[ends - 1], 0)).tolist() if len(final) else [0] * len(words)
        return [ids[i:k] for i, k in zip([0, *stops], stops, strict=False)]


class TextCodec:
    """Ids and decoded bytes of whole texts, remembering the pieces and words met lately."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        self.replay = MergeReplay(read_ranks(ranks_path))
        self._split = regex.compile(pattern)
        self._words = Recent(self._encode_words, KEPT)
        self.pieces = PieceMemo(self._encode_pieces, KEPT)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        return chain.from_iterable(self.replay.encode([w.encode("utf-8", "replace") for w in words[i:i + AT_ONCE]])
                                   for i in range(0, len(words), AT_ONCE))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        self._words.turn_over()
        found, known = list(map(self._split.findall, pieces)), self._words.known
        self._words.learn({w for ws in found for w in ws if w not in known})
        return [known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws]) for ws in found]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        return (np.frombuffer(b"".join(values), "<u4") for values in self.pieces(texts))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.replay.tokens.__getitem__, ids))


_codecs: dict[tuple[str, str], TextCodec] = {}
_forgetting: dict[tuple[str, str], threading.Timer] = {}


def _forget(key: tuple[str, str]) -> None:
    if _codecs.pop(key, None):
        gc.collect()  # a codec's memories refer back to it


@contextmanager
def codec(ranks_path: str, pattern: str = PATTERN) -> Iterator[TextCodec]:
    """The codec of a rank file, which stays in the Python process for the next task.

    Spark keeps idle processes, so one that gets no such task for
    `IDLE_SECONDS` drops the codec with all that it remembers.
    """
    key = (ranks_path, pattern)
    if key in _forgetting:
        _forgetting.pop(key).cancel()
    found = _codecs.get(key) or TextCodec(*key)
    _codecs[key] = found
    try:
        yield found
    finally:
        _forgetting[key] = timer = threading.Timer(IDLE_SECONDS, _forget, (key,))
        timer.daemon = True
        timer.start()


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, with_ids: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every row, and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids with
    single spaces) and ``decoded_sha256`` (of the decoded bytes). With
    ``with_ids`` the ids follow as an array, ``ids``. A null or empty text has
    no ids. One row comes out for each row that goes in, repeated rows
    included; other columns are not read. Nothing is shuffled. ``ranks_path``
    names a file that every executor has.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec(ranks_path, pattern) as encoder:
            decimal = list(map(str, range(max(encoder.replay.tokens) + 1)))
            for batch in batches:
                for rows in row_slices(batch, "text"):
                    arrays, ids_sha, text_sha = [], [], []
                    for ids in encoder([t or "" for t in rows.column("text").to_pylist()]):
                        listed = ids.tolist()
                        arrays.append(ids)
                        ids_sha.append(hashlib.sha256(" ".join(map(decimal.__getitem__, listed)).encode()).hexdigest())
                        text_sha.append(hashlib.sha256(encoder.decode(listed)).hexdigest())
                    counts = np.array(list(map(len, arrays)), np.int64)
                    columns = [rows.column("doc_id"), pa.array(counts), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
                    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                    if with_ids:
                        ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32))))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)
