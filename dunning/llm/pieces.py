"""Encode whole texts by encoding each distinct piece of text once.

The tokenizers here split a text by a pattern before they merge bytes, and a
single space that a visible character follows always opens a new match. So a
text may be cut before such spaces, each distinct piece encoded once, and the
results joined: the outcome is that of encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable

_CUT = re.compile(r" (?=\S)")
#: A space that stays within a piece.
_INNER = re.compile(r" (?:\s|\Z)")
#: The longest piece worth keeping.
_KEPT_LENGTH = 80


class Recent:
    """Values of ``encode`` for the pieces met lately, within a bounded memory.

    When the newer half holds ``most`` pieces it takes the place of the older
    one, so pieces in use stay. ``encode`` takes a list and returns one value
    for each.
    """

    def __init__(self, encode: Callable[[list], Iterable], most: int):
        self._encode, self._most = encode, most
        self.known: dict[Hashable, object] = {}
        self._older: dict[Hashable, object] = {}

    def turn_over(self) -> None:
        """Forget what wasn't met since the last time, if the newer half is full."""
        if len(self.known) > self._most:
            self.known, self._older = {}, self.known

    def learn(self, pieces: set) -> None:
        """See to it that ``known`` has all ``pieces``."""
        met = pieces & self._older.keys() if self._older else set()
        self.known.update(zip(met, map(self._older.__getitem__, met), strict=True))
        if fresh := list(pieces - met):
            self.known.update(zip(fresh, self._encode(fresh), strict=True))


class PieceMemo:
    """Encodes texts by ``encode``, which takes a list of pieces and returns one value for each; ``most`` as in `Recent`."""

    def __init__(self, encode: Callable[[list[str]], Iterable], most: int):
        self._spaced = Recent(lambda pieces: encode([" " + p for p in pieces]), most)  # kept without their space
        self._opening = Recent(encode, most)

    def __call__(self, texts: list[str]) -> list[list]:
        """For each text the values of its pieces, in order; none for an empty text."""
        self._spaced.turn_over()
        self._opening.turn_over()
        get, first = self._spaced.known.get, self._opening.known
        out, waiting, inner = [], [], set()
        for text in texts:
            parts = text.split(" ")
            opening, values = parts[0], list(map(get, parts))
            gaps = [i for i, v in enumerate(values) if v is None and i]
            if gaps and _INNER.search(text):
                parts = _CUT.split(text)
                opening, values = parts[0], list(map(get, parts))
                gaps = [i for i, v in enumerate(values) if v is None and i]
            new = [parts[i] for i in gaps]
            inner.update(new)
            out.append(values)
            waiting.append((opening, gaps, new))
        openings = {o for o, _, _ in waiting if o and o not in first}
        self._spaced.learn(inner)
        self._opening.learn(openings)
        known = self._spaced.known
        for values, (opening, gaps, new) in zip(out, waiting, strict=True):
            for i, p in zip(gaps, new, strict=True):
                values[i] = known[p]
            values[:1] = [first[opening]] if opening else []
        for memo, pieces in ((known, inner), (first, openings)):
            if max(map(len, pieces), default=0) > _KEPT_LENGTH:
                for p in [p for p in pieces if len(p) > _KEPT_LENGTH]:
                    memo.pop(p, None)
        return out
