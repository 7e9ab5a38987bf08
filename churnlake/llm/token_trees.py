"""Token counts that follow edits without encoding whole texts again.

A text is cut at each space that begins a word; tokens never cross such a cut. Leaves
of a few dozen pieces, with their lengths and token counts, carry a segment tree of
sums. An edit descends the tree to the leaves it touches, encodes these again together
with the two characters of context that decide on a cut, and passes the difference up
to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.vocabulary import TextEncoder, encoder, groups, pieces, spread

#: Pieces in a leaf.
LEAF = 32


def leaves_of(texts: Sequence[str], words: TextEncoder) -> list[np.ndarray]:
    """(characters, tokens) of each leaf of every text, all texts encoded together."""
    firsts, rest, others = words.cut(texts)
    starts = np.cumsum(others + 1) - others - 1
    table = np.empty((len(firsts) + len(rest), 2), dtype=np.int64)
    later = np.ones(len(table), dtype=bool)
    later[starts] = False
    table[starts] = np.stack([pc.utf8_length(firsts).to_numpy(), words.counts(firsts)], axis=1)
    table[later] = np.stack([pc.utf8_length(rest).to_numpy() + 1, words.counts(rest, " ")], axis=1)
    per_text = others // LEAF + 1
    cuts = np.repeat(starts, per_text) + LEAF * spread(np.zeros(len(starts), np.int64), per_text)
    return np.split(np.add.reduceat(table, cuts, axis=0), np.cumsum(per_text)[:-1]) if len(texts) else []


class TokenTree:
    """Lengths and token counts of a text's leaves, and their sums over a binary tree.

    ``sums[1]`` is the root, the children of node i are 2i and 2i + 1, and the leaves
    are the last half. Each row is (characters, tokens).
    """

    def __init__(self, text: str, words: TextEncoder, leaves: np.ndarray | None = None):
        self.text, self.words, self.encoded = text, words, 0
        self._build(leaves_of([text], words)[0] if leaves is None else leaves)

    def _leaves(self, text: str) -> list[tuple[int, int]]:
        """(characters, tokens) of each leaf of a short text that starts and ends at cuts."""
        self.encoded += len(text)
        cut = pieces(text)
        parts = [(" " if i else "") + " ".join(cut[i : i + LEAF]) for i in range(0, len(cut), LEAF)]
        return [(len(p), len(e.ids)) for p, e in zip(parts, self.words.tokenizer.encode_batch_fast(parts, add_special_tokens=False))]

    def _build(self, leaves: Sequence) -> None:
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.leaves = len(leaves)
        self.sums = np.zeros((2 * self.size, 2), dtype=np.int64)
        self.sums[self.size : self.size + len(leaves)] = leaves
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def _set(self, leaf: int, value: tuple[int, int]) -> None:
        node = leaf + self.size
        change = np.array(value) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from start to end; places outside the text are moved to its ends."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        # A cut is decided by its space and the character after it, so one that lies at least two before the edit stands.
        first, left = self.find(max(0, start - 2))
        last, right = self.find(min(end, max(0, len(self.text) - 1)))
        right += int(self.sums[last + self.size, 0])
        self.text = self.text[:start] + new + self.text[end:]
        right += len(new) - (end - start)
        # The cut after the last leaf stands if the edit ended before it: its own two characters are unchanged.
        fresh = self._leaves(self.text[left:right])
        if len(fresh) <= last - first + 1:
            for k in range(first, last + 1):
                self._set(k, fresh[k - first] if k - first < len(fresh) else (0, 0))
        else:
            own = self.sums[self.size : self.size + self.leaves].tolist()
            self._build([leaf for leaf in (*own[:first], *fresh, *own[last + 1 :]) if leaf[0]] or [(0, 0)])


COUNTS = "doc_id long, tokens_before long, n_tokens long, n_edits long, n_chars long, encoded_chars long"


def recount(
    docs: DataFrame, edits: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts of every row before and after its edits.

    ``edits`` has doc_id, seq, start, end and new: in the order of ``seq``, the
    characters from start to end (exclusive, in code points of the text as edited so
    far) give way to ``new``. Null places mean 0, a null ``new`` removes. Edits of
    unknown or null ids do nothing; if an id repeats, its edits apply to one of its rows
    and the others are counted as they stand. ``encoded_chars`` counts the characters that edits made it encode.

    A document's edits depend on each other, so one task takes them one by one,
    holding a single document at a time.
    """
    key = F.col(id_col).cast("long")
    texts = docs.select(key.alias("doc_id"), F.lit(-1).cast("long").alias("seq"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.coalesce(F.col(text_col), F.lit("")).alias("new"), F.lit(True).alias("is_text"))
    changes = edits.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("seq").cast("long"), F.lit(0)), F.coalesce(F.col("start").cast("int"), F.lit(0)),
        F.coalesce(F.col("end").cast("int"), F.lit(0)), F.coalesce("new", F.lit("")), F.lit(False),
    ).where("doc_id IS NOT NULL")
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary.value)
        names = COUNTS.replace(" long", "").split(", ")
        tree, current, before, done = None, None, 0, 0
        rows: list[tuple] = []

        def finish() -> None:
            if tree:
                rows.append((current, before, tree.tokens, done, len(tree.text), tree.encoded))

        def batch_of_rows() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            texts = batch.column("new").filter(batch.column("is_text")).to_pylist()
            leaves = (found for group in groups(texts) for found in leaves_of(group, words))
            for doc_id, start, end, new, is_text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "end", "new", "is_text"))):
                if is_text:
                    finish()
                    tree, current, done = TokenTree(new, words, next(leaves)), doc_id, 0
                    before = tree.tokens
                elif tree and doc_id == current:
                    done += 1
                    tree.replace(start, end, new)
            yield batch_of_rows()
        finish()
        yield batch_of_rows()

    together = texts.union(changes).repartition("doc_id").sortWithinPartitions("doc_id", F.desc("is_text"), "seq", "start", "end", "new")
    return together.mapInArrow(count, COUNTS)
