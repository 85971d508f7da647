"""Word, line and character counts for a text, and the ratios derived from them."""

import string
from collections import Counter
from math import log1p, sqrt
from typing import NamedTuple

import numpy as np

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The bytes that count as word characters, symbols, punctuation, uppercase letters and digits.
_COUNTED_BYTES = (
    {*range(256)} - {*_CONTINUATION_BYTES, *string.whitespace.encode()},
    b"#*$%&|<>",
    string.punctuation.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)
_BYTE_CLASSES = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _COUNTED_BYTES], int
)


class TextCounts(NamedTuple):
    """Word, line and character counts for one text.

    Words are split on ASCII whitespace. Short words have at most three bytes, and repeat words
    belong to a trigram that occurs more than once. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. `word_chars` counts code points; the character classes
    after it are ASCII only.
    """

    n_words: int
    n_distinct_words: int
    n_short_words: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    word_chars: int
    n_symbols: int
    n_punctuation: int
    n_capitals: int
    n_digits: int

    def ratios(self) -> dict[str, float]:
        """Return length-normalised statistics, all of which are 0 for a text with no words.

        Log and square root transforms stabilise their variance.
        """
        words = self.n_words or 1
        chars = self.word_chars or 1
        lines = self.n_lines or 1
        return {
            "word_length": log1p(self.word_chars / words),
            "short_words": self.n_short_words / words,
            "symbols": sqrt(self.n_symbols / chars),
            "punctuation": sqrt(self.n_punctuation / chars),
            "capitals": sqrt(self.n_capitals / chars),
            "digits": sqrt(self.n_digits / chars),
            "duplicate_lines": sqrt(self.n_dup_lines / lines),
            "repeat_words": sqrt(self.n_repeat_words / words),
        }


def compute_text_counts(text: bytes) -> TextCounts:
    """Compute the counts for a complete UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextCounts(
        len(words),
        len(set(words)),
        np.count_nonzero(word_lengths <= 3),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts.tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
