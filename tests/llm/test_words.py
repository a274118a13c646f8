"""What counts as a word."""

import numpy as np

from pedalwise.llm.words import find_words


def words_of(*texts):
    data = [t.encode() for t in texts]
    found = find_words(np.frombuffer(b"".join(data), np.uint8), np.concatenate(([0], np.cumsum([len(d) for d in data]))))
    return [(int(t), "".join(map(chr, found.points[a:b]))) for t, a, b in zip(found.text, found.start, found.end)]


def test_marks_belong_to_letters_but_are_no_words():
    assert words_of("Cafe\u0301 OK", "\u2764\ufe0f 12", "1\ufe0f\u20e3", "", "\u0939\u093f") == [(0, "cafe\u0301"), (0, "ok"), (4, "\u0939\u093f")]
