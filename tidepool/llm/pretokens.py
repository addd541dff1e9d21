"""Splitting texts into the units a byte-level BPE vocabulary is applied to.

The split follows the published pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
but is computed for many texts at once from the classes of neighbouring code
points.  Which code points are letters, numbers or white space is asked from the
tokenizer library itself, so both agree whatever Unicode version it has.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache, partial

import numpy as np

from tidepool.llm.textbatches import ragged_take, span_hashes

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
_QUOTE, _BLANK = 0x27, 0x20


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, found by letting the library split strings of them.

    Consecutive code points that the library keeps in one unit share a class,
    so only one point of each such unit is then probed for the class itself.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    splitter = ByteLevel(add_prefix_space=False, use_regex=True)

    def units(text: str) -> list[int]:
        return [start for _, (start, _) in splitter.pre_tokenize_str(text)]

    classes = np.zeros(0x110000, np.uint8)
    ranges = [(p, p + 1) for p in range(0x80)]
    for low in [*range(0x80, 0xD800, 0x40), *range(0xE000, 0x110000, 0x40)]:
        cuts = [low + s for s in units("".join(map(chr, range(low, low + 0x40))))]
        ranges += zip(cuts, [*cuts[1:], low + 0x40])
    for low, high in ranges:
        point = chr(low)
        if len(units(f"a{point}a")) == 1:
            classes[low:high] = LETTER
        elif len(units(f"1{point}1")) == 1:
            classes[low:high] = NUMBER
        elif len(units(f"!{point}!")) > 1:
            classes[low:high] = SPACE
    return classes


def unit_starts(points: np.ndarray, breaks: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each code point.

    ``breaks`` marks positions where a text (or a part split off by a special
    token) starts; position 0 must be one.
    """
    kind = classes[points]
    start = breaks.copy()
    start[1:] |= kind[1:] != kind[:-1]
    if len(points) < 2:
        return start
    # The last white space before something else: a blank joins what follows, any other stands alone.
    last = np.flatnonzero((kind[:-1] == SPACE) & start[1:] & ~breaks[1:])
    start[last] = True
    start[last[points[last] == _BLANK] + 1] = False
    # 's 't 'm 'd 're 've 'll after an apostrophe that stands alone.
    quote = np.flatnonzero((points[:-1] == _QUOTE) & start[:-1] & (kind[1:] == LETTER) & ~breaks[1:])
    if len(quote):
        one = points[quote + 1]
        ends = np.append(points, 0)[quote + 2]
        inside = ~np.append(breaks, True)[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = inside & (((one == ord("r")) | (one == ord("v"))) & (ends == ord("e")) | (one == ord("l")) & (ends == ord("l")))
        hit = short | long
        start[quote[hit] + 1] = False
        after = quote[hit] + np.where(short[hit], 2, 3)
        after = after[after < len(points)]
        start[after[kind[after] == LETTER]] = True
    return start


class UnitMemo:
    """Token ids of units met before, so that frequent units are not encoded anew in every slice.

    Holds at most ``limit`` units and the last slice's; beyond that it starts over.
    """

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               encode_new: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after the other, and the number of ids of each unit.

        ``encode_new`` does the same for the starts and ends of units not known yet.
        """
        hashes, first, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new[at == len(self.hashes)] = True
        if new.any():
            ids, counts = encode_new(starts[first[new]], ends[first[new]])
            self.places = np.insert(self.places, at[new], len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, at[new], counts)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.hashes, hashes)
        counts = self.counts[at][unit]
        return self.ids[ragged_take(self.places[at][unit], counts)], counts


class UnitEncoder:
    """Encodes texts unit by unit; ``encode_new`` says how, and special tokens' own strings become their ids."""

    special: dict[str, int]
    classes: np.ndarray
    memo: UnitMemo

    def encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def finder(self) -> re.Pattern:
        """Matches special tokens' own strings; nothing where there are none."""
        return re.compile("(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")")

    def encode_units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after the other, and the number of ids of each unit."""
        return self.memo.encode(data, starts, ends, partial(self.encode_new, data))

    def split_units(self, text: str, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A string's bytes, the code points where its units start, and the units' edges in the bytes."""
        raw = np.frombuffer(text.encode(), np.uint8)
        starts = np.flatnonzero(unit_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32), breaks, self.classes))
        return raw, starts, np.append(np.flatnonzero((raw & 0xC0) != 0x80)[starts], len(raw))

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short texts taken together, and the number of ids of each."""
        pieces, owners = [], []
        for k, text in enumerate(texts):
            found = self.finder().split(text) if any(s in text for s in self.special) else (text,)
            pieces += [p for p in found if p]
            owners += [k] * sum(map(bool, found))
        totals = np.zeros(len(texts), np.int64)
        if not pieces:
            return np.zeros(0, np.int64), totals
        at = np.r_[0, np.cumsum([len(p) for p in pieces])]
        breaks = np.zeros(at[-1], bool)
        breaks[at[:-1]] = True
        text = "".join(pieces)
        raw, starts, edges = self.split_units(text, breaks)
        ids, counts = self.encode_units(raw, edges[:-1], edges[1:])
        of_piece = np.add.reduceat(counts, np.searchsorted(starts, at[:-1]))
        special = [k for k, p in enumerate(pieces) if p in self.special]
        if special:  # a special token's own string becomes its one id
            ends = np.cumsum(of_piece)
            keep = np.ones(len(ids), bool)
            for k in special:
                keep[ends[k] - of_piece[k] + 1:ends[k]] = False
                ids[ends[k] - of_piece[k]] = self.special[pieces[k]]
                of_piece[k] = 1
            ids = ids[keep]
        np.add.at(totals, owners, of_piece)
        return ids, totals
