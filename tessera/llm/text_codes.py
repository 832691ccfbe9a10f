"""Texts as arrays of folded code points, the form the character n-gram operators work on."""

from __future__ import annotations

import numpy as np

SPACE = 32
CODE_POINTS = 0x110000


def _fold(ch: str, digits: bool) -> int:
    if ch.isalpha():
        low = ch.lower()
        return ord(low) if len(low) == 1 else ord(ch)
    return ord(ch) if digits and ch.isdecimal() else SPACE


def fold_table(digits: bool) -> np.ndarray:
    """Per code point: its lower-case letter (or the digit, if ``digits``), else a space."""
    return np.fromiter((_fold(chr(i), digits) for i in range(CODE_POINTS)), np.uint32, CODE_POINTS)


def folded(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text under a fold table, with every run of other characters as one space, and each kept character's position.

    A leading run is dropped; a trailing run leaves one final space.
    """
    codes = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes != SPACE
    keep[1:] |= keep[:-1].copy()
    at = np.flatnonzero(keep)
    return codes[at], at
