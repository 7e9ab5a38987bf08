import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlake.llm.token_blocks import BLOCK, BlockWriter, document_tokens, pack, read_documents, tokenized, tokenizer_json, unpack


class File(io.BytesIO):
    def size(self):
        return len(self.getvalue())

    def read_at(self, n, at):
        return self.getvalue()[at : at + n]


@pytest.mark.parametrize("ids", [
    np.arange(5), np.full(3000, 7), np.random.default_rng(0).integers(0, 50257, 5000), np.r_[np.zeros(1000), [2**32 - 1] * 30, np.arange(2000)],
    np.random.default_rng(1).integers(0, 2**32, 2 * BLOCK),
])
def test_blocks_round_trip(ids):
    ids = ids.astype(np.uint32)
    blocks = pack(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert (unpack(b"".join(blocks), starts)[: len(ids)] == ids).all()


def test_files_round_trip():
    draw = np.random.default_rng(2)
    docs = [(None, draw.integers(0, 50257, 10)), (-5, np.empty(0)), *((i, draw.integers(0, 50257, n)) for i, n in enumerate([1, 1024, 200_000, 3, 0, 70_000]))]
    docs = [(i, ids.astype(np.uint32)) for i, ids in docs]
    file = File()
    writer = BlockWriter(file)
    for i, ids in docs:
        writer.add(i, ids)
    writer.close()
    for (i, ids), (got_i, got) in zip(docs, read_documents(file), strict=True):
        assert i == got_i and (ids == got).all()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def test_whole_table(spark, sf001, tokenizer):
    docs = sorted(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    want, start = [], 0
    for i, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_tokens(spark, sf001).collect())) == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b", 1), (5, "a b", 1), (None, "x", 2), (1, None, 3), (2, "", 4)], "doc_id long, text string, id int")
    rows = sorted(tokenized(docs).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(None, 2), (1, 1), (2, 1), (5, 3), (5, 3)]
    assert tokenized(docs.limit(0)).count() == 0
