"""Words of whole texts as 64-bit hashes, for the operators that compare word sequences."""

from __future__ import annotations

import numpy as np

from tidepool.llm.textbatches import mix, span_hashes, spans

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_ALPHANUMERIC = np.ones(256, bool)
_ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space, A-Z lower-cased, and n + 1 offsets of each text's words."""
    lower = _LOWER[data]
    starts, ends, words = spans(~_BLANK[lower], offsets)
    return span_hashes(lower, starts, ends), words


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``spaced_words``, for runs of a-z, 0-9 and non-ASCII characters."""
    lower = _LOWER[data]
    starts, ends, words = spans(_ALPHANUMERIC[lower], offsets)
    return span_hashes(lower, starts, ends), words


def windows(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` consecutive words within a text.

    A text of fewer words, but not none, has one window over all of them.
    Returns the hashes, each window's first word, and n + 1 offsets by text.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    edges = np.r_[0, np.cumsum(per_text)]
    first = np.repeat(offsets[:-1] - edges[:-1], per_text) + np.arange(edges[-1])
    padded = np.append(words, np.zeros(width, np.uint64))
    hashes = np.zeros(len(first), np.uint64)
    short = np.repeat(counts < width, per_text)
    size = np.repeat(counts, per_text)
    for k in range(width):
        word = padded[first + k]
        if short.any():
            word[short & (size <= k)] = 0
        hashes = mix(hashes ^ word) + np.uint64(k + 1)
    return hashes, first, edges
