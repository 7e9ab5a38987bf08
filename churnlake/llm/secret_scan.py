"""Secrets in text, found with Spark's own functions.

Three patterns find assigned secrets, access key ids and long hex strings. A
further search takes any long unbroken string and slides a window over it: the
counts of the characters in the window are carried along, one added and one
removed per step, and the Shannon entropy follows from them. A string is reported
when some window exceeds the limit of its character class, unless an allow-list
knows it as harmless or a pattern has reported it already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.tables import read_table

#: Pattern, capture group that must have the least length, least length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "entropy"]

#: Short enough for a 128-bit key in base64, which has 22 characters.
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes from the narrowest on: symbols, and bits per character from which a window is a secret.
#: Nine in ten random keys of 22 characters reach the limit of their class.
CLASSES: Mapping[str, tuple[str, float]] = {
    "hex": ("0123456789ABCDEFabcdef", 3.05),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567=", 3.45),
    "lower": ("abcdefghijklmnopqrstuvwxyz0123456789", 3.5),
    "upper": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.5),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.85),
}
#: Strings that look random but are public or made up.
ALLOWED = (
    r"^[0-9]+$",  # plain numbers
    r"^[^0-9]+$",  # words, slugs and paths without a digit
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity hashes of web resources
    r"(?i)example|placeholder|changeme|xxxx",
    r"(?i)abcdefgh|01234567|qwertyui",
)

Span = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Start, kind and end of each match, from the lengths of the matches and of the text between them."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(
        F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"))),
        checked,
        lambda step, part: F.struct(step["gap"].alias("gap"), step["size"].alias("size"), (F.length(part) >= least).alias("good")),
    )
    walked = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{Span}>").alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["size"]).alias("at"),
            F.when(
                s["good"],
                F.concat(
                    acc["spans"],
                    F.array(F.struct((acc["at"] + s["gap"]).alias("start"), F.lit(kind).alias("kind"), (acc["at"] + s["gap"] + s["size"]).alias("end"))),
                ),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(f"array<{Span}>"))


def peak_entropy(text: Column, symbols: str, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits per character, of any window of the text.

    The state holds the count of every symbol and the sum of c * log2(c) over the
    counts; a step changes two counts and the two terms that belong to them. Counts are
    kept as the characters of a string, which is cheaper to change than an array.
    A text shorter than the window has entropy 0; all its characters must be symbols.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    term = lambda count: F.element_at(terms, count + 1)
    count_at = lambda counts, place: F.ascii(F.substring(counts, place, F.lit(1))) - ord("0")
    with_count = lambda counts, place, count: F.overlay(counts, F.char(count + ord("0")), place, F.lit(1))
    start = F.struct(F.lit("0" * len(symbols)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(0.0).alias("peak"))

    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of a value that is worked out once, however often it is named."""
        return F.transform(F.array(value), use)[0]

    def leave(state: Column, place: Column) -> Column:
        """Counts and sum without the symbol at this place."""
        before = count_at(state["counts"], place)
        return F.struct(with_count(state["counts"], place, before - 1).alias("counts"), (state["total"] - term(before) + term(before - 1)).alias("total"))

    def enter(kept: Column, place: Column) -> Column:
        """Counts and sum with one more symbol of this place."""
        count = count_at(kept["counts"], place)
        return F.struct(with_count(kept["counts"], place, count + 1).alias("counts"), (kept["total"] + term(count + 1) - term(count)).alias("total"))

    def step(chars: Column, state: Column, char: Column) -> Column:
        seen, place = state["seen"] + 1, lambda c: F.instr(F.lit(symbols), c)
        kept = F.when(seen > window, leave(state, place(F.element_at(chars, F.greatest(seen - window, F.lit(1)))))).otherwise(
            F.struct(state["counts"].alias("counts"), state["total"].alias("total"))
        )

        def measure(new: Column) -> Column:
            entropy = F.when(seen >= window, F.lit(math.log2(window)) - new["total"] / window).otherwise(0.0)
            return F.struct(new["counts"].alias("counts"), new["total"].alias("total"), seen.alias("seen"), F.greatest(state["peak"], entropy).alias("peak"))

        return bound(bound(kept, lambda k: enter(k, place(char))), measure)

    peak = bound(F.split(text, ""), lambda chars: F.aggregate(chars, start, lambda state, char: step(chars, state, char))["peak"])
    return F.when(F.length(text) >= window, peak).otherwise(0.0)


def is_random(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a string has a window of too high entropy for its class and is not on the allow-list."""
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | text.rlike(pattern)
    verdict = F.lit(False)
    for symbols, limit in reversed(CLASSES.values()):
        own = F.length(F.translate(text, symbols, "")) == 0
        verdict = F.when(own, peak_entropy(text, symbols) >= limit).otherwise(verdict)
    return F.when(harmless, False).otherwise(verdict)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Per row: its id, ``base`` and ``spans``, arrays of (start, kind, end).

    ``kind`` is a place in ``KINDS``; places in the text are code points, ends
    exclusive. ``base`` holds what the patterns found, ``spans`` also the random
    strings. A null or empty text has none. Rows are scanned one by one, so
    repeated rows and null ids are reported as they come.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = [_spans(text, pattern, group, least, k) for k, (pattern, group, least) in enumerate(PATTERNS.values())]
    rows = rows.select(
        "doc_id", "text", F.array_sort(F.concat(*found)).alias("base"), _spans(text, CANDIDATE, 0, WINDOW, len(PATTERNS)).alias("long")
    )
    new = F.filter(
        F.col("long"),
        lambda s: ~F.exists(F.col("base"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        & is_random(F.substring(text, s["start"] + 1, s["end"] - s["start"]), allowed),
    )
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", new)).alias("spans"))


def written(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
