"""Words of many texts at once, as runs of letters in lower case."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from pedalwise.llm.text_bytes import runs, text_of


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: is it a letter, is it a mark, and its lower-case form if that is one sign."""
    signs = sys.maxunicode + 1
    kind = np.frombuffer("".join(unicodedata.category(chr(i))[0] for i in range(signs)).encode(), np.uint8)
    lowered = np.fromiter((ord(low) if len(low := chr(i).lower()) == 1 else i for i in range(signs)), np.uint32, signs)
    return kind == ord("L"), kind == ord("M"), lowered


class Words(NamedTuple):
    """Words of some texts: ``points[start:end]`` is a word in lower case, ``text`` holds it.

    ``start`` and ``end`` count from the first text; ``bounds`` says where each text begins.
    """

    points: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts given as UTF-8 bytes: letters with the marks on them, but not marks alone, as in emoji."""
    is_letter, is_mark, lowered = _letters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    signs = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
    letter = is_letter[points]
    start, end = runs(letter | is_mark[points], signs)
    before = np.concatenate(([0], np.cumsum(letter)))
    real = before[end] > before[start]
    start, end = start[real], end[real]
    return Words(lowered[points], signs, start, end, text_of(start, signs))
