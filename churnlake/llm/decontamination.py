"""Benchmark passages inside documents, with small edits allowed.

An edit destroys at most q of the q-grams that a passage and its copy share. A
copy of m characters with at most k edits therefore keeps m - q + 1 - k * q of them,
and all of these lie on at most k + 1 neighbouring diagonals, a diagonal being the
place in the document less the place in the passage. So shared q-grams are counted
in bands of diagonals that overlap by k; a band that reaches the bound is a region
worth aligning, and no copy can be missed. The alignment then decides.

A document may quote only part of a long passage. Such a passage is therefore also
searched in overlapping windows, each with edits of its own, so that any quote of
``QUOTE`` words holds a whole window.

Benchmarks are taken in blocks of bounded size. Each block's q-gram index goes to
every task, and every document is searched as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.tables import read_table

Q = 8
#: Edits allowed per character of a passage.
EDIT_SHARE = 0.08
#: Characters of benchmark text whose index is sent to the tasks at once.
BLOCK_CHARS = 4_000_000
#: A longer text is searched in overlapping segments of this length, to bound memory.
SEGMENT_CHARS = 1_000_000
#: Words of a quote that is found in any longer passage, and of the windows that see to it.
QUOTE = 50
WINDOW = 30
HITS = "array<struct<item_id:long,first_word:int,edits:int>>"

_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 22


def plain(text: str | None) -> str:
    """Lower case with single spaces; null is empty."""
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit code for the q characters from each place on, built by doubling the length."""
    code, size, factor = chars.astype(np.uint64), 1, _BASE
    while size < Q and len(code) > size:
        code = code[:-size] * np.uint64(factor) + code[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return code if size == Q else code[:0]


def edit_budget(length: int, edit_share: float = EDIT_SHARE) -> int:
    """Edits allowed for a passage, never so many that the bound on shared q-grams drops below one."""
    return max(0, min(int(length * edit_share), (length - Q) // Q))


def band_distance(passage: np.ndarray, text: np.ndarray, first: int, last: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the text, and where that part starts.

    Only alignments on the diagonals first..last are considered, which is all of them
    with at most ``budget`` edits when these diagonals hold such an alignment. Past the
    budget the search stops with budget + 1.
    """
    width = last - first + 1
    lanes = np.arange(width)
    low = first + lanes  # where each diagonal starts in the text
    inside = (low >= 0) & (low <= len(text))
    big = 1 << 20
    cost = np.where(inside, 0, big)
    begin = low.copy()
    for i, char in enumerate(passage.tolist()):
        at = low + i
        same = np.zeros(width, dtype=bool)
        ok = (at >= 0) & (at < len(text))
        same[ok] = text[at[ok]] == char
        step = cost + np.where(ok, ~same, big)
        skip = np.append(cost[1:] + 1, big)  # the passage's character is missing in the text
        take = skip < step
        step, begin = np.where(take, skip, step), np.where(take, np.append(begin[1:], 0), begin)
        # the text has characters that the passage lacks: carried from the left at one edit each
        carried = np.minimum.accumulate((step - lanes) * width + lanes)
        source = carried % width
        cost, begin = step[source] + lanes - source, begin[source]
        if cost.min() > budget:
            return budget + 1, -1
    best = int(cost.argmin())
    return int(cost[best]), int(begin[best])


def windows(passage: str) -> list[str]:
    """Parts of a passage of which every quote of ``QUOTE`` words holds one; none if it is no longer than that."""
    words = passage.split(" ")
    last = len(words) - WINDOW
    return [" ".join(words[i : i + WINDOW]) for i in [*range(0, last, QUOTE - WINDOW + 1), last]] if len(words) > QUOTE else []


class PassageIndex:
    """The q-grams of a block of benchmark passages."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        whole = [(i, t) for i, t in ((i, plain(t)) for i, t in items) if i is not None and len(t) >= Q]
        # Each whole passage is followed by its windows.
        kept = [(n, codes(part)) for n, (_, t) in enumerate(whole) for part in (t, *windows(t)) if len(part) >= Q]
        self.ids = [i for i, _ in whole]
        self.owner = [n for n, _ in kept]
        self.passages = [p for _, p in kept]
        self.lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.budgets = np.array([edit_budget(n, edit_share) for n in self.lengths], dtype=np.int64)
        self.least = self.lengths - Q + 1 - Q * self.budgets
        found = [grams(p) for p in self.passages]
        all_grams = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(all_grams, kind="stable")
        self.item = np.repeat(np.arange(len(kept)), [len(g) for g in found]).astype(np.int64)[order]
        self.place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in found]])[order]
        self.grams, self.starts = np.unique(all_grams[order], return_index=True)
        self.counts = np.diff(np.append(self.starts, len(order)))
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, own: np.ndarray) -> list[tuple[int, int]]:
        """(passage, first diagonal) of each band that shares enough q-grams with the text of these q-grams."""
        at = np.flatnonzero(self.filter[own >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return []
        slot = np.minimum(np.searchsorted(self.grams, own[at]), len(self.grams) - 1)
        real = self.grams[slot] == own[at]
        at, slot = at[real], slot[real]
        counts = self.counts[slot]
        posting = np.arange(counts.sum()) + np.repeat(self.starts[slot] - (np.cumsum(counts) - counts), counts)
        item, diagonal = self.item[posting], np.repeat(at, counts) - self.place[posting]
        likely = (np.bincount(item, minlength=len(self.passages)) >= self.least)[item]
        item, diagonal = item[likely], diagonal[likely]
        if not len(item):
            return []
        step = self.budgets[item] + 1  # bands start at every multiple of it and are 2 * budget + 1 wide
        band = diagonal // step
        also = diagonal % step < step - 1  # these diagonals lie in the band before as well
        item, band = np.append(item, item[also]), np.append(band, band[also] - 1)
        low, span = int(band.min()), int(band.max() - band.min()) + 1
        keys, shared = np.unique(item * span + band - low, return_counts=True)
        item, band = keys // span, keys % span + low
        enough = shared >= self.least[item]
        return list(zip(item[enough].tolist(), (band * (self.budgets[item] + 1))[enough].tolist()))

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, words before the region, edits) for each passage found, at its best region.

        A passage found as a whole counts as such, otherwise its best window does.
        """
        text = plain(text)
        best: dict[int, tuple[bool, int, int]] = {}
        if not self.ids or len(text) < Q:
            return []
        overlap = int((self.lengths + self.budgets).max())
        for begin in range(0, len(text), SEGMENT_CHARS):
            chars = codes(text[begin : begin + SEGMENT_CHARS + overlap])
            for part, first in self.regions(grams(chars)):
                budget, item = int(self.budgets[part]), self.owner[part]
                in_part = part > 0 and self.owner[part - 1] == item
                if item in best and best[item][:2] <= (in_part, 0):
                    continue
                edits, start = band_distance(self.passages[part], chars, first, first + 2 * budget, budget)
                if edits <= budget and (item not in best or (in_part, edits) < best[item][:2]):
                    best[item] = (in_part, edits, begin + start)
        return [(self.ids[i], text.count(" ", 0, start), edits) for i, (_, edits, start) in sorted(best.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    if block:
        yield block


def _search(block: Broadcast, edit_share: float) -> Callable[[Column | str], Column]:
    @F.pandas_udf(HITS)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(block.value, edit_share)
        for batch in texts:
            yield pd.Series([[dict(zip(("item_id", "first_word", "edits"), hit)) for hit in index.search(t)] for t in batch])

    return search


def contamination(text: Column | str, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", edit_share: float = EDIT_SHARE) -> Column:
    """Array of (item_id, first_word, edits): the benchmark passages inside a text column.

    Letter case and the kind and amount of white space don't count. ``first_word`` is
    the number of words before the region. Null and empty texts hold nothing.
    Passages without an id, or shorter than a q-gram, are never reported; of equal
    passages each is. Passages too short for an edit must occur exactly.
    """
    found = F.array().cast(HITS)
    for block in _blocks(benchmark, id_col, text_col):
        found = F.concat(found, _search(benchmark.sparkSession.sparkContext.broadcast(block), edit_share)(text))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows that hold no benchmark passage, with all their columns."""
    return docs.where(F.size(contamination(F.col(text_col), benchmark)) == 0)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in any document: its item, place and edits."""
    docs = read_table(spark, data_dir, "documents")
    hits = contamination("text", read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")
