"""Word hashes and shingle sets of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, with A-Z lower-cased; equal on every machine."""
    words = (text or "").encode().lower().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words (8 at most), evenly spread over 64 bits."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out += (words[k:k + len(out)] ^ (words[k:k + len(out)] >> np.uint64(31))) * _FACTORS[k]
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words is one shingle, one without words has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))
