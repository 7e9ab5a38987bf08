"""Quality rules on how far text compresses.

Repetitive text compresses far better than prose, and encoded or random text far
worse. How well prose itself compresses depends on its length, so the accepted
ratio of raw to zstandard-compressed bytes is a band per length. The whole text
is held against the band of its length, and so is each fixed chunk of a longer
text, which finds a bad stretch that the whole hides. Scripts whose letters take
several bytes compress differently and have bands of their own.

Text strewn with symbols compresses about like prose, and so do short texts of
random hexadecimal or base64 words. The first is known by the symbols themselves,
the second by words that mix digits, small and capital letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.tables import read_table

#: (from so many UTF-8 bytes, least ratio, greatest ratio), by whether letters mostly take one byte.
#: The least lie just below licences, manuals and program messages in 30 languages, the greatest about a tenth above.
BANDS = {
    True: (
        (0, 1.15, 2.60),
        (512, 1.20, 2.75),
        (1024, 1.42, 2.90),
        (2048, 1.60, 3.10),
        (4096, 1.75, 3.30),
        (8192, 1.85, 3.50),
        (16384, 2.00, 3.60),
        (32768, 2.15, 3.60),
        (131072, 2.40, 3.60),
    ),
    False: (
        (0, 1.15, 2.60),
        (512, 1.18, 3.10),
        (1024, 1.22, 3.70),
        (2048, 1.38, 4.05),
        (4096, 1.50, 4.30),
        (8192, 1.65, 4.60),
        (16384, 1.78, 5.00),
        (32768, 1.95, 5.40),
        (131072, 2.30, 5.40),
    ),
}
#: UTF-8 bytes per character from which letters count as taking several.
WIDE = 1.5
CHUNK_BYTES = 4096
#: The share of chunks that may lie outside the band.
CHUNK_TOLERANCE = 0.25
LEVEL = 3
#: The plain rules: fewest words, and the greatest share of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
#: Greatest share of symbols among the characters of words; in prose they stay below 0.06.
MAX_SYMBOL_SHARE = 0.1

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


#: Greatest share of words that look encoded; in prose it stays below 0.3.
MAX_ENCODED_SHARE = 0.5
_ENCODED = re.compile(
    rb"(?<!\S)(?=[A-Za-z0-9+/=_-]*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]))[A-Za-z0-9+/=_-]+(?!\S)"
)
_NO_MARK = bytes(set(range(256)) - set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    pairs = codes[:-1] * len(ids) + codes[1:]
    if len(ids) > 2_000_000:  # three ids no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, where, counts = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True, return_counts=True)
    again = counts[where] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def is_encoded(raw: bytes, n_words: int) -> bool:
    """Whether too many words mix digits with letters, or have a capital after a small letter."""
    most = MAX_ENCODED_SHARE * n_words
    # each such word has a digit or a capital, and most prose has too few of them to need the search
    return len(raw.translate(None, _NO_MARK)) > most and sum(1 for _ in _ENCODED.finditer(raw)) > most


def in_band(raw: bytes, ratio: float) -> bool:
    """Whether prose of the length and script of this UTF-8 text can have this ratio."""
    characters = len(raw.translate(None, _CONTINUATION))
    bands = BANDS[len(raw) < WIDE * characters]
    low, high = next((low, high) for start, low, high in reversed(bands) if len(raw) >= start)
    return low <= ratio <= high


def compression(raw: bytes, squeeze, chunk_bytes: int = CHUNK_BYTES) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its chunks outside their band.

    The last chunk ends with the text and may overlap the one before it, so every
    byte is in a chunk of full size. A text of at most one chunk has no chunks.
    """
    ratio = len(raw) / len(squeeze(raw)) if raw else 0.0
    if len(raw) <= chunk_bytes:
        return ratio, 0.0
    starts = [*range(0, len(raw) - chunk_bytes, chunk_bytes), len(raw) - chunk_bytes]
    chunks = [raw[s : s + chunk_bytes] for s in starts]
    bad = sum(not in_band(chunk, chunk_bytes / len(squeeze(chunk))) for chunk in chunks)
    return ratio, bad / len(starts)


def measure(text: str | None, squeeze) -> tuple:
    """All measures of one text, in the order of ``RESULT``; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    spaces = sum(text.count(c) for c in " \t\n\v\f\r")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED_SHARE * len(words)
    ratio, bad_chunks = compression(raw, squeeze)
    symbols, characters = sum(text.count(c) for c in SYMBOLS), len(text) - spaces
    prose = symbols <= MAX_SYMBOL_SHARE * characters and not is_encoded(raw, len(words))
    kept = not failed and prose and in_band(raw, ratio) and bad_chunks <= CHUNK_TOLERANCE
    return (
        len(words), characters, symbols, len(lines) - len(set(lines)),
        repeats, failed, kept, ratio, bad_chunks,
    )


def _measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    names = [field.split()[0] for field in RESULT.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(t, squeeze) for t in batch], columns=names)


def quality(text: Column | str) -> Column:
    """Struct of the measures and verdict of a text column.

    A null, empty or blank text has no words and is not kept. Each row is judged
    by its own text alone, so repeated rows get equal verdicts.
    """
    return F.pandas_udf(_measured, RESULT)(text)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes all rules, with all their columns."""
    return docs.where(quality(F.col(text_col))["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")
