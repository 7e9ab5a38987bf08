"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents. They are cut into blocks of 1,024.
Each block subtracts its least id and packs the rest at the width that holds nine in
ten of them; the few that need more bits keep their upper bits in an exception list.
The file ends with an index of where each block starts and one of its documents, so
any document can be read without the ones before it.

Layout, all integers little-endian::

    "TOKPFOR1"
    blocks: u32 least id, u8 width, u16 exceptions, packed low bits,
            exception places (u16 each), their upper bits (u32 each)
    block starts (u64 each), document ids (i64 each; the least i64 stands for null),
    tokens per document (u64 each)
    u64 blocks, u64 documents, u64 tokens
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.staging import shared_folder, staged
from churnlake.llm.vocabulary import encoder, groups
from churnlake.sources.tables import read_table

MAGIC = b"TOKPFOR1"
BLOCK = 1024
#: Share of a block's ids that the packed width must hold.
PERCENTILE = 90
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
#: Blocks packed or unpacked at once.
GROUP = 64
NULL_ID = -(1 << 63)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def pack(ids: np.ndarray) -> list[bytes]:
    """Blocks of an array of ids; a last block that isn't full repeats its final id."""
    rows = -(-len(ids) // BLOCK)
    table = np.append(ids, np.repeat(ids[-1:], rows * BLOCK - len(ids))).astype(np.uint32).reshape(rows, BLOCK)
    least = table.min(axis=1)
    rest = table - least[:, None]
    typical = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    blocks: list[bytes] = [b""] * rows
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, bitorder="little")[:, :, :width]
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        upper = rest[own].astype(np.uint64) >> np.uint64(width)
        for k, row in enumerate(own.tolist()):
            places = np.flatnonzero(upper[k])
            head = np.array([(least[row], width, len(places))], dtype=HEAD)
            blocks[row] = head.tobytes() + packed[k].tobytes() + places.astype("<u2").tobytes() + upper[k][places].astype("<u4").tobytes()
    return blocks


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that start at these places in the data."""
    heads = [np.frombuffer(data, HEAD, 1, s)[0] for s in starts.tolist()]
    widths = np.array([h["width"] for h in heads])
    out = np.empty((len(starts), BLOCK), dtype=np.uint32)
    for width in np.unique(widths).tolist():
        own, size = np.flatnonzero(widths == width), BLOCK * width // 8
        packed = np.stack([np.frombuffer(data, np.uint8, size, starts[i] + HEAD.itemsize) for i in own])
        bits = np.zeros((len(own), BLOCK, 32), dtype=np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        out[own] = np.packbits(bits, axis=2, bitorder="little").reshape(len(own), -1).view("<u4")
    for i, head in enumerate(heads):
        if n := int(head["exceptions"]):
            at = int(starts[i]) + HEAD.itemsize + BLOCK * int(head["width"]) // 8
            out[i, np.frombuffer(data, "<u2", n, at)] |= np.frombuffer(data, "<u4", n, at + 2 * n) << np.uint32(head["width"])
        out[i] += head["least"]
    return out.ravel()


class BlockWriter:
    """Writes documents to one file as they come; holds no more than a group of blocks."""

    def __init__(self, out):
        self.out, self.at = out, len(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.held = self.tokens = 0
        self.starts: list[int] = []
        self.documents: list[tuple[int, int]] = []
        out.write(MAGIC)

    def _write(self, ids: np.ndarray) -> None:
        for block in pack(ids) if len(ids) else []:
            self.starts.append(self.at)
            self.at += len(block)
            self.out.write(block)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((NULL_ID if doc_id is None else doc_id, len(ids)))
        self.tokens += len(ids)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= GROUP * BLOCK:
            ids = np.concatenate(self.waiting)
            full = len(ids) - len(ids) % BLOCK
            for start in range(0, full, GROUP * BLOCK):
                self._write(ids[start : min(full, start + GROUP * BLOCK)])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def close(self) -> None:
        self._write(np.concatenate([np.empty(0, np.uint32), *self.waiting]))
        index = np.array(self.documents, dtype="<i8").reshape(-1, 2)
        for part in (np.array(self.starts, "<u8"), index[:, 0], index[:, 1]):
            self.out.write(part.tobytes())
        self.out.write(np.array([len(self.starts), len(index), self.tokens], "<u8").tobytes())


def read_documents(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, ids) of each document of an open file, in order."""
    size = file.size()
    blocks, documents, tokens = np.frombuffer(file.read_at(24, size - 24), "<u8").tolist()
    tail = size - 24 - 8 * blocks - 16 * documents
    starts = np.frombuffer(file.read_at(8 * blocks, tail), "<u8").astype(np.int64)
    doc_ids = np.frombuffer(file.read_at(8 * documents, tail + 8 * blocks), "<i8")
    lengths = np.frombuffer(file.read_at(8 * documents, tail + 8 * (blocks + documents)), "<u8").astype(np.int64)
    ends, held, block = np.append(starts, tail), np.empty(0, np.uint32), 0
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist()):
        parts = [held]
        have = len(held)
        while have < length:
            to = min(blocks, block + GROUP)
            data = file.read_at(int(ends[to] - ends[block]), int(ends[block]))
            parts.append(unpack(data, starts[block:to] - starts[block]))
            have, block = have + len(parts[-1]), to
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield (None if doc_id == NULL_ID else doc_id), held[:length]
        held = held[length:]


MANIFEST = "part long, file string, documents long, tokens long"


def write_token_files(
    docs: DataFrame, out_dir: str, tokenizer: str, order: Sequence[Column | str] = ("doc_id",), end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode documents into files below a folder, in the given order; returns the files in that order.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Each document ends
    with ``end_id``; a null or empty text has that id only. Null ids come first, and
    rows with equal order values follow each other in any order. The folder must be
    one that all executors share. A task that runs again writes a new file, and only
    files of completed tasks are in the returned table: part, file, documents, tokens.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"key{i}" for i in range(len(keys))]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *[k.alias(n) for k, n in zip(keys, names)])
    ordered = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("id", "text")
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary.value)
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        out = store.open_output_stream(f"{root}/{name}", compression=None)
        writer = BlockWriter(out)
        for batch in batches:
            doc_ids = iter(batch.column("id").to_pylist())
            for texts in groups(batch.column("text").to_pylist()):
                for ids in words.encode(texts).ended(end_id).split():
                    writer.add(next(doc_ids), ids)
        writer.close()
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [len(writer.documents)], "tokens": [writer.tokens]})

    return staged(ordered.mapInArrow(write, MANIFEST).where("documents > 0"), "token-files")


def read_token_files(files: DataFrame, out_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the files themselves.

    ``start`` is the number of ids in all documents before it, ``ids_crc32`` the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    rows = []
                    for doc_id, ids in read_documents(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                    columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file as text, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenized(docs: DataFrame, order: Sequence[Column | str] = ("doc_id",), tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to the session's shared folder and describe each document as read back."""
    uri = shared_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, uri, tokenizer_json(tokenizer_dir), order), uri)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of the token ids of every document, from files in ascending id order."""
    return tokenized(read_table(spark, data_dir, "documents"))
