"""Fill-in-the-middle training texts, cut at the ends of lines or of characters.

Texts are viewed as UTF-8 bytes, eight to a 64-bit word. Arithmetic on whole
words marks the bytes that a unit begins or ends with. Running counts of the
marks tell how many units a text has, and a search in them finds the word that
holds any given mark; which of its eight bytes it is follows from the word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.llm.text import row_slices, text_bytes

#: What stands before the prefix, the suffix and the middle of a text.
MARKERS = ("<P>", "<S>", "<M>")
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH
_LINE_FEEDS = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)


def byte_words(data: np.ndarray) -> np.ndarray:
    """The bytes as 64-bit words, with zeros after the last one."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    return padded.view("<u8")


def line_feeds(words: np.ndarray) -> np.ndarray:
    """Words whose bytes have the high bit where ``words`` hold a line feed."""
    x = words ^ _LINE_FEEDS
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def first_bytes(words: np.ndarray) -> np.ndarray:
    """Words whose bytes have the high bit where a UTF-8 character begins."""
    return ~(words & ~(words << _ONE)) & _HIGH


class Marks:
    """Counts and finds the marked bytes of some words."""

    def __init__(self, flags: np.ndarray):
        self._flags = flags
        self._counts = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(np.bitwise_count(flags), out=self._counts[1:])

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many marks stand before each byte."""
        word, rest = places >> 3, (places & 7).astype(np.uint64)
        return self._counts[word] + np.bitwise_count(self._flags[word] & ((_ONE << (rest * np.uint64(8))) - _ONE))

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """The byte of each mark, given by its number from 0."""
        word = np.searchsorted(self._counts, numbers, "right") - 1
        flags, skipped = self._flags[word], numbers - self._counts[word]
        for k in range(7):  # clear the marks before the wanted one
            flags = np.where(skipped > k, flags & (flags - _ONE), flags)
        return word * 8 + (np.bitwise_count((flags & (~flags + _ONE)) - _ONE) >> 3)


def unit_cuts(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, object]:
    """Units of every text, and a function from numbers of units to the bytes where those end."""
    starts, stops, words = offsets[:-1], offsets[1:], byte_words(data)
    if unit == "line":
        marks = Marks(line_feeds(words))
        open_end = (stops > starts) & (data[np.maximum(stops - 1, 0)] != 0x0A) if len(data) else np.zeros(len(starts), bool)
        counts = marks.before(stops) - marks.before(starts) + open_end
    elif unit == "character":
        marks = Marks(first_bytes(words))
        counts = marks.before(stops) - marks.before(starts)
    else:
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")

    def ends(taken: np.ndarray) -> np.ndarray:
        found, inner = np.where(taken > 0, stops, starts), np.flatnonzero((taken > 0) & (taken < counts))
        at = marks.before(starts[inner]) + taken[inner]
        found[inner] = marks.place(at - 1) + 1 if unit == "line" else marks.place(at)
        return found

    return counts, ends


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Reject markers that could be read at a place where none was written."""
    for a in markers:
        for b in markers:
            if not a or (a != b and a in b) or any(a.endswith(b[:k]) for k in range(1, len(b)) if k < len(a)):
                raise ValueError(f"markers must not overlap: {markers}")


def fill_in_middle(docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Move a middle part of every whole ``text`` to its end.

    Two cuts, drawn from a hash of ``seed`` and ``doc_id``, part a text of n
    units into prefix, middle and suffix, any of which may be empty. The form
    is 'psm' (markers before prefix, suffix, middle), 'spm' (suffix, prefix,
    middle; ``suffix_first`` per cent of the texts), or 'plain', the text as
    it is: for empty and null texts, for those that hold a marker, and for all
    but ``percent`` per cent.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``
    (null if plain) and ``output``, one row for each row of ``docs``. Repeated
    ids are cut at the same hashes, and a null id counts as no digits. Nothing
    is shuffled; other columns are not read.
    """
    _check_markers(markers)
    marks = [m.encode() for m in markers]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                ids, texts = rows.column("doc_id").to_pylist(), pc.fill_null(rows.column("text"), "")
                data, offsets = text_bytes(texts)
                counts, ends = unit_cuts(data, offsets, unit)
                digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
                h = np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)
                one, two = h[:, 0] % (counts + 1), h[:, 1] % (counts + 1)
                cut, back = ends(np.minimum(one, two)), ends(np.maximum(one, two))
                plain = (counts == 0) | (h[:, 2] % 100 >= percent)
                for m in markers:
                    plain |= pc.match_substring(texts, m).to_numpy(zero_copy_only=False)
                spm = h[:, 3] % 100 < suffix_first
                characters = Marks(first_bytes(byte_words(data)))
                at = [characters.before(x) for x in (offsets[:-1], cut, back)]
                whole, out = data.tobytes(), []
                for a, b, c, d, as_is, suffix_leads in zip(offsets[:-1].tolist(), cut.tolist(), back.tolist(), offsets[1:].tolist(), plain.tolist(), spm.tolist(), strict=True):
                    if as_is:
                        out.append(whole[a:d])
                    elif suffix_leads:
                        out.append(b"".join((marks[1], whole[c:d], marks[0], whole[a:b], marks[2], whole[b:c])))
                    else:
                        out.append(b"".join((marks[0], whole[a:b], marks[1], whole[c:d], marks[2], whole[b:c])))
                form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(form, pa.string()), pa.array(at[1] - at[0], pa.int64(), mask=plain),
                     pa.array(at[2] - at[1], pa.int64(), mask=plain), pa.array(out, pa.binary()).view(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(move, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(form: str | Column, output: str | Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that `fill_in_middle` made an output of that form from."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    parts = F.split(output, "|".join(re.escape(m) for m in markers))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
