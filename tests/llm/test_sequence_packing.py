import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlake.llm.sequence_packing import TOKENIZER_FILE, document_sequences, packed_sequences, piece_digests
from churnlake.llm.token_blocks import tokenizer_json


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json(name=TOKENIZER_FILE))


def check(sequences, length):
    """Sequences are gapless and full but for the last; their pieces cover their tokens. Returns ids by piece."""
    rows = sorted(sequences.collect())
    assert [r.sequence_id for r in rows] == list(range(len(rows)))
    found = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        full = r is not rows[-1]
        power = r.n_tokens & (r.n_tokens - 1) == 0
        assert r.n_tokens == length if full else 0 < r.n_tokens <= length
        assert len(ids) == (r.n_tokens if power else length) and not ids[r.n_tokens :].any()
        at = 0
        for p in r.pieces:
            assert p.offset == at
            at += p.length
            found[p.doc_id].append((p.start, ids[p.offset : at].tolist(), p.doc_tokens))
        assert at == r.n_tokens
    return found


def test_whole_table(spark, sf001, tokenizer):
    pieces = defaultdict(list)
    ends = defaultdict(int)
    for r in document_sequences(spark, sf001).collect():
        pieces[r.doc_id].append(r)
        ends[r.sequence_id] = max(ends[r.sequence_id], r.offset + r.length)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(pieces) == len(docs) and sorted(ends) == list(range(len(ends))) and sum(n < 2048 for n in ends.values()) <= 1
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(pieces[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


@pytest.mark.parametrize("partitions", [1, 7])
def test_odd_rows(spark, tokenizer, partitions):
    long = "one two three four five " * 40
    docs = [(1, long, 1), (2, None, 2), (3, "", 3), (None, "x y", 4), (4, " \n ", 5), *((i, "a b", 6) for i in range(5, 60))]
    frame = spark.createDataFrame(docs, "doc_id long, text string, part int").repartition(partitions, "doc_id")
    found = check(packed_sequences(frame, tokenizer_json(name=TOKENIZER_FILE), length=16), 16)
    for doc_id, text, _ in docs:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(found[doc_id])
        assert [i for _, ids, _ in parts for i in ids] == want and {n for *_, n in parts} == {len(want)}


def test_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 3, "doc_id long, text string")
    words = tokenizer_json(name=TOKENIZER_FILE)
    assert sorted(r.offset for r in piece_digests(packed_sequences(docs, words)).collect()) == [0, 2, 4]
    assert packed_sequences(docs.limit(0), words).count() == 0
