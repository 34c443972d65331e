"""Language-agnostic document statistics for distinguishing prose from spam, menus and other low-quality text."""

from __future__ import annotations

import operator
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.llm.columns import utf8_bytes

_PROSE_PUNCTUATION = ".,;:'\"-()"
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    string.whitespace,
)
_IS_IN_CLASS = np.array(
    [
        [chr(byte) in class_chars for byte in range(256)]
        for class_chars in _BYTE_CLASSES
    ],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Text quality features. Lengths are in bytes. Undefined ratios and means are 0, so empty text gives all zeros."""

    words: float
    mean_word_length: float
    short_word_share: float
    repeated_word_share: float
    stutter_share: float
    repeated_trigram_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    words_per_line: float
    repeated_line_share: float
    unfinished_line_share: float

    @classmethod
    def of(cls, text: bytes) -> TextStatistics:
        words = text.split()
        lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
        num_upper, num_digits, num_punctuation, num_symbols, num_whitespace = (
            _IS_IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        )
        num_non_whitespace = len(text) - num_whitespace
        num_trigrams = max(len(words) - 2, 0)
        per_byte, per_word, per_line, per_trigram = (
            1 / max(n, 1)
            for n in (num_non_whitespace, len(words), len(lines), num_trigrams)
        )
        return cls(
            words=len(words),
            mean_word_length=num_non_whitespace * per_word,
            short_word_share=np.count_nonzero(
                np.fromiter(map(len, words), np.int64, len(words)) <= 3
            )
            * per_word,
            repeated_word_share=(len(words) - len(set(words))) * per_word,
            stutter_share=sum(map(operator.eq, words, words[1:])) * per_word,
            repeated_trigram_share=(
                num_trigrams - len(set(zip(words, words[1:], words[2:], strict=False)))
            )
            * per_trigram,
            upper_case_share=num_upper * per_byte,
            digit_share=num_digits * per_byte,
            punctuation_share=num_punctuation * per_byte,
            symbol_share=num_symbols * per_byte,
            words_per_line=len(words) * per_line,
            repeated_line_share=(len(lines) - len(set(lines))) * per_line,
            unfinished_line_share=sum(
                not line.endswith(_SENTENCE_ENDS) for line in lines
            )
            * per_line,
        )


def text_statistics(text_col: str) -> Column:
    """Return the ``TextStatistics`` fields as a struct of doubles. Null text is treated as empty."""

    @F.arrow_udf(", ".join(f"{name} double" for name in TextStatistics._fields))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        stats = np.array(
            [TextStatistics.of(text.as_py()) for text in texts], np.float64
        )
        return pa.StructArray.from_arrays(list(stats.T), TextStatistics._fields)

    return compute_statistics(utf8_bytes(text_col))
