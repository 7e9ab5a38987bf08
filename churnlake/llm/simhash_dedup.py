"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is eight bytes. Two fingerprints that differ in at most two bits
differ in at most two bytes, so they share at least six bytes in place. An
inverted index over positional bytes finds such pairs. An entry for a single
byte would list 1/256 of all fingerprints, so an entry stands for the bytes at
six positions together: two fingerprints meet in an entry exactly when they share
that many, and no list can exceed the 65,536 values of the other two bytes. What
meets is tallied byte by byte, then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.components import component_roots
from churnlake.llm.staging import staged
from churnlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BYTES = 8
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set when over half of the shingle hashes have it set.

    Words are separated by ASCII white space, A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    counts, join = np.zeros(64, dtype=np.int64), b" ".join
    for start in range(0, n, 65536):  # in blocks, so that a very long text needs little memory
        hashes = np.array([digest(join(words[i : i + shingle_words]), SEED) for i in range(start, min(n, start + 65536))], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) per row; the fingerprint's 64 bits are held as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("print"))


def _links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of one index entry wherever a chain of close pairs does.

    Small entries compare all their pairs at once. In larger ones each value looks up
    its possible neighbours, of which there are at most 137 within the two free bytes.
    """
    free = np.bitwise_or.reduce(values ^ values[0])
    if len(values) <= 128:
        apart = values[:, None] ^ values[None, :]
        tally = (apart[..., None].view(np.uint8) == 0).sum(axis=-1)
        close = (tally >= BYTES - max_bits) & (np.bitwise_count(apart) <= max_bits)
        left, right = np.nonzero(np.triu(close, 1))
        yield from zip(values[left].tolist(), values[right].tolist())
        return
    bits = [np.uint64(1 << b) for b in range(64) if int(free) >> b & 1]
    values = np.sort(values)
    for n in range(1, max_bits + 1):
        for flips in combinations(bits, n):
            other = values ^ np.bitwise_or.reduce(np.array(flips))
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            hit = (values[at] == other) & (values < other)
            yield from zip(values[hit].tolist(), other[hit].tolist())


def _forest(links: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Each linked value with the least value it reaches; values are those of one entry."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join all that lie within ``max_bits``.

    Of the pairs in an index entry only a tree is kept, so a crowd of close
    fingerprints yields as many links as it has members, not their square.
    """
    kept = [sum(255 << 8 * p for p in places) for places in combinations(range(BYTES), BYTES - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    entries = (
        prints.select("print").where("print IS NOT NULL").distinct()
        .select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("places", "shared"))
        .repartition("places", "shared")
        .sortWithinPartitions("places", "shared")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), dtype=np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
            starts, ends = np.append(0, new), np.append(new, len(rows))
            out: list[tuple[int, int]] = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                out += [(a, b) for a, b in _forest(_links(rows[s:e, 2].copy().view(np.uint64), max_bits)).items() if a != b]
            ab = np.array(out, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ab[:, 0]), pa.array(ab[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy().astype(np.int64) for name in ("places", "shared", "print")])
            rows = np.concatenate([rest, rows])
            if not len(rows):
                continue
            # the last entry may go on in the next batch
            cut = len(rows) - int(np.argmin((rows[::-1, :2] == rows[-1, :2]).all(axis=1))) if (rows[0, :2] != rows[-1, :2]).any() else 0
            rest = rows[cut:]
            if cut:
                yield linked(rows[:cut])
        if len(rest):
            yield linked(rest)

    return entries.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, print, component_id) per row.

    Rows belong together when a chain of fingerprints within ``max_bits`` joins them;
    ``component_id`` is the least id among them. Rows without words share
    fingerprint 0. Null ids are never chosen: a component of null ids only has a
    null component id. Repeated rows each return a row.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = component_roots(close_links(firsts, max_bits)).select(F.col("node").alias("print"), "root")
    rooted = staged(firsts.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root")), "rooted-prints")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the least id of each component, with all its columns.

    Of rows that repeat an id, one stays. Rows without an id can't be named as
    copies, so they all stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    place = "_place_among_equal_ids"
    first = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    known = docs.where(F.col(id_col).isNotNull()).join(copies, id_col, "left_anti").withColumn(place, first).where(F.col(place) == 1)
    return known.select(*docs.columns).union(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and component of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
