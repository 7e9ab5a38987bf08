"""Encoding many texts at once, each distinct word only once.

A byte-level BPE tokenizer never merges across the start of a word, so texts can be cut
there, equal words counted as one, and the ids of each joined again. Arrow finds the
distinct words and numpy joins their ids, so that Python and the tokenizer handle no
word of a batch twice.

Two kinds of tokenizer are known by their files: those that keep white space, where a
space before a visible character begins a word, and those that drop it and lower-case
the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import BPE

#: Characters of text that are encoded together; only speed and memory depend on it.
GROUP_SIZE = 8 << 20
#: A space after which the next character is white space, or nothing.
_LOOSE_SPACE = re.compile(r" (?!\S)")
_CUT = re.compile(r" (?=\S)")
#: Units of a text that keeps its white space. NUL stands between words and counts as their end.
_KEPT_UNITS = regex.compile(r"\0|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\0]+|\s+(?![^\s\0])|\s+")
#: Units of a lower-case text without its white space.
_DROPPED_UNITS = regex.compile(r"\0|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\0]+")
#: Words that only the tokenizer itself may cut: with letters that not every version of
#: Unicode knows, marks that combine, a NUL or what may be a special token.
_KEPT_RARE = r"[^\x01-\x1B\x20-\x84\x86-\x{4FF}]|<\|"
_DROPPED_RARE = r"[^\x01-\x1B\x20-\x84\x86-\x{12F}\x{131}-\x{2FF}\x{400}-\x{482}\x{48A}-\x{4FF}]|<\|"


def pieces(text: str) -> list[str]:
    """The text cut at each space that begins a word; every piece but the first lacks that space."""
    return _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


def _byte_names() -> dict[int, str]:
    """The characters by which byte-level BPE names bytes: visible ones themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch, one stretch after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _join(strings: pa.Array, between: str) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), between)[0].as_py()


class Coded:
    """Token ids of several strings: ``ids[starts[i] : starts[i] + lengths[i]]`` are those of string i."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, lengths
        self.starts = np.cumsum(lengths) - lengths

    def take(self, places: np.ndarray) -> Coded:
        """The strings at these places, in their order."""
        lengths = self.lengths[places]
        return Coded(self.ids[spread(self.starts[places], lengths)], lengths)

    def ended(self, end_id: int) -> Coded:
        """The strings with one more id at the end of each."""
        return Coded(np.insert(self.ids, self.starts + self.lengths, end_id), self.lengths + 1)

    def split(self) -> list[np.ndarray]:
        """The ids of each string."""
        return np.split(self.ids, self.starts[1:]) if len(self.starts) else []

    def joined(self, counts: np.ndarray) -> Coded:
        """Strings that each join the next ``counts[i]`` strings."""
        ends = np.append(0, np.cumsum(self.lengths))[np.append(0, np.cumsum(counts))]
        return Coded(self.ids, np.diff(ends))


class TextEncoder:
    """Ids of whole texts, equal to those of the tokenizer without special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        self.keeps_space = not suffix
        # Merges alone, on units found here. Named bytes include no space, so spaces can stand between units.
        self.names = _byte_names() | {0: " "}
        options = {"end_of_word_suffix": suffix} if suffix else {}
        self.merge = Tokenizer(BPE(vocab=model["vocab"], merges=merges, cache_capacity=0, ignore_merges=model.get("ignore_merges", False), **options))
        self.merge.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.sizes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
        for token, i in model["vocab"].items():
            self.sizes[i] = len(token.removesuffix(suffix))

    def _units(self, units: pa.Array) -> Coded:
        """Ids of units that merges never cross; a unit NUL has none."""
        lengths = pc.binary_length(units).to_numpy() * pc.not_equal(units, "\0").to_numpy(zero_copy_only=False)
        texts = (_join(units.slice(i, 512), "\0") for i in range(0, len(units), 512))
        named = [t.translate(self.names) if t.isascii() else t.encode().decode("latin-1").translate(self.names) for t in texts]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.merge.encode_batch_fast(named, add_special_tokens=False)] or [np.empty(0, np.uint32)])
        # A unit ends with the token that reaches its last byte.
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths), side="right")
        return Coded(ids, np.diff(ends, prepend=0))

    def _whole(self, words: list[str]) -> Coded:
        """Ids of words as the tokenizer itself cuts them."""
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return Coded(np.concatenate([np.empty(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64))

    def words(self, words: pa.Array, before: str = "") -> Coded:
        """Ids of each word with ``before`` put before it."""
        distinct, places = self._distinct(words, before)
        return distinct.take(places)

    def counts(self, words: pa.Array, before: str = "") -> np.ndarray:
        """How many ids each word has with ``before`` put before it."""
        distinct, places = self._distinct(words, before)
        return distinct.lengths[places]

    def _distinct(self, words: pa.Array, before: str) -> tuple[Coded, np.ndarray]:
        """Ids of the distinct words, and the place of each word among them."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        rare = pc.match_substring_regex(distinct, _KEPT_RARE if self.keeps_space else _DROPPED_RARE)
        single = pc.and_not(pc.utf8_is_alpha(distinct), rare)
        usual = distinct.filter(pc.invert(pc.or_(single, rare)))
        letters = pc.binary_join_element_wise(before, distinct.filter(single), "")
        text = f"{before}{_join(usual, chr(0) + before)}\0" if len(usual) else ""
        if self.keeps_space:
            found = _KEPT_UNITS.findall(text)
        else:
            letters, found = pc.utf8_lower(letters), _DROPPED_UNITS.findall(text.lower())
        units = pa.concat_arrays([letters, pa.array(found, pa.string())]).dictionary_encode()
        places = units.indices.to_numpy()
        ends = np.flatnonzero(places == pc.index(units.dictionary, "\0").as_py())
        counts = np.append(np.ones(len(letters), np.int64), np.diff(ends, prepend=len(letters) - 1))
        known = self._units(units.dictionary).take(places).joined(counts)
        other = self._whole([before + w for w in distinct.filter(rare).to_pylist()])
        order = np.empty(len(distinct), np.int64)
        kind = pc.add(pc.cast(pc.invert(single), "int8"), pc.cast(rare, "int8")).to_numpy()
        order[np.argsort(kind, kind="stable")] = np.arange(len(distinct))
        both = Coded(np.append(known.ids, other.ids), np.append(known.lengths, other.lengths))
        return both, order[coded.indices.to_numpy()]

    def encode(self, texts: Sequence[str]) -> Coded:
        """Ids of each text."""
        if not self.keeps_space:
            cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
            return self.words(cut.flatten()).joined(pc.list_value_length(cut).to_numpy())
        firsts, rest, counts = self.cut(texts)
        first, others = self.words(firsts), self.words(rest, " ").joined(counts)
        order = np.arange(2 * len(texts)).reshape(2, -1).T.ravel()
        return Coded(np.append(first.ids, others.ids), np.append(first.lengths, others.lengths)).take(order).joined(np.full(len(texts), 2))

    def cut(self, texts: Sequence[str]) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """The first piece of each text, all its other pieces without the space before them, and how many these are."""
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        loose = [i for i, text in enumerate(texts) if _LOOSE_SPACE.search(text)]
        if loose:
            order = np.arange(len(texts))
            order[loose] = len(texts) + np.arange(len(loose))
            cut = pa.concat_arrays([cut, pa.array([_CUT.split(texts[i]) for i in loose], cut.type)]).take(pa.array(order))
        return pc.list_element(cut, 0), pc.list_slice(cut, 1).flatten(), pc.list_value_length(cut).to_numpy() - 1


def groups(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """Stretches of the texts that are small enough to encode at once; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_SIZE:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process, which later tasks use again."""
    return TextEncoder(tokenizer_json)
