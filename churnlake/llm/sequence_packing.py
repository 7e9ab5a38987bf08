"""Training sequences of a fixed length, cut from all documents laid end to end.

The first pass encodes the documents and notes how many ids each partition has. Prefix
sums over these totals say where every document starts in the one long row of ids. The
second pass cuts that row at multiples of the sequence length. A task writes sequences
that lie within its own rows whole; of those that reach into other tasks' rows it writes
its share as a boundary record, and the shares are joined afterwards. Only the very last
sequence can be short, whatever the lengths of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.staging import staged
from churnlake.llm.token_blocks import tokenizer_json
from churnlake.llm.vocabulary import encoder, groups
from churnlake.sources.tables import read_table

LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
PAD_ID = 0

ENCODED = "part int, doc_id long, start long, doc_tokens long, ids binary"
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64())])
SHARE = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(PIECE)), ("whole", pa.bool_())])
SHARES = (
    "sequence_id long, offset long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>, whole boolean"
)


def encoded(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The ids of every document, and where they start among those of its partition."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in groups(batch.column("text").to_pylist()):
                coded = words.encode(texts).ended(end_id)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(texts), pa.int32()), "doc_id": batch.column("doc_id").slice(at, len(texts)),
                    "start": start + coded.starts, "doc_tokens": coded.lengths, "ids": pa.array([ids.astype("<u4").tobytes() for ids in coded.split()], pa.binary()),
                })
                at, start = at + len(texts), start + len(coded.ids)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return staged(rows.mapInArrow(encode, ENCODED), "encoded-documents", "zstd")


def shares(placed: DataFrame, length: int) -> DataFrame:
    """Sequences, or the shares of them, that each task's documents make up.

    Rows that follow each other are joined as they come, so any order and any cut of
    the table give the right shares; in the order written there are fewest.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        pieces: list[dict] = []
        first = at = 0

        def share() -> dict:
            record = {"sequence_id": first // length, "offset": first % length, "n_tokens": at - first, "ids": np.concatenate(ids).tobytes(), "pieces": pieces, "whole": at - first == length}
            ids.clear()
            return record

        for batch in batches:
            rows = []
            for doc_id, start, n, content in zip(*(batch.column(c) for c in ("doc_id", "start", "doc_tokens", "ids"))):
                doc_id, start, n, own = doc_id.as_py(), start.as_py(), n.as_py(), np.frombuffer(content.as_buffer(), "<u4")
                done = 0
                while done < n:
                    if ids and (at != start + done or at % length == 0):
                        rows.append(share())
                    if not ids:
                        first, pieces = start + done, []
                    take = min(n - done, length - (start + done) % length)
                    pieces.append({"doc_id": doc_id, "start": done, "length": take, "offset": (start + done) % length, "doc_tokens": n})
                    ids.append(own[done : done + take])
                    done += take
                    at = start + done
            yield pa.RecordBatch.from_pylist(rows, schema=SHARE)
        if ids:
            yield pa.RecordBatch.from_pylist([share()], schema=SHARE)

    return placed.mapInArrow(cut, SHARES)


def padded_length(n_tokens: Column, length: int) -> Column:
    """The length to which a sequence is padded: the full one, unless its own is a power of two."""
    return F.when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(length)


def packed_sequences(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, pad_id: int = PAD_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents as sequences: sequence_id (gapless from 0), n_tokens, ids and pieces.

    ``ids`` holds little-endian unsigned 32-bit integers, padding included; ``n_tokens``
    counts those before it. ``pieces`` says which part of which document lies where:
    doc_id, start (its ids before the piece), length, offset in the sequence and
    doc_tokens, all ids of the document. Each document ends with ``end_id``, so a null
    or empty text has that id only. Null and repeated doc_ids are kept as they are, each
    row being a document of its own; no rows give no sequences. Other columns are ignored.
    """
    rows = encoded(docs, tokenizer, end_id, id_col, text_col)
    totals = rows.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    # One row for each partition.
    placed = rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "doc_tokens", "ids")
    cut = staged(shares(placed, length), "sequence-shares", "zstd")
    # A sequence has at most as many shares as tokens.
    parts = cut.where("NOT whole").groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "n_tokens", "ids", "pieces"))).alias("s"))
    joined = parts.select(
        "sequence_id", F.aggregate("s", F.lit(0).cast("long"), lambda n, s: n + s.n_tokens).alias("n_tokens"),
        F.aggregate("s", F.lit(b""), lambda ids, s: F.concat(ids, s.ids)).alias("ids"), F.flatten("s.pieces").alias("pieces"),
    )
    padding = F.lit(int(pad_id).to_bytes(4, "little"))
    size = (4 * padded_length(F.col("n_tokens"), length)).cast("int")
    return cut.where("whole").select("sequence_id", "n_tokens", "ids", "pieces").union(
        joined.select("sequence_id", "n_tokens", F.rpad("ids", size, padding), "pieces")
    )


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document, with the checksum of its ids."""
    ids = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset"
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every part of every document lies in the packed sequences."""
    return piece_digests(packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_json(name=TOKENIZER_FILE)))
