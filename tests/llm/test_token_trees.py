import random

import pytest
from tokenizers import Tokenizer

from churnlake.llm.token_blocks import tokenizer_json
from churnlake.llm.token_trees import TokenTree, recount
from churnlake.llm.vocabulary import TextEncoder


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_follow_random_edits(whole):
    draw = random.Random(6)
    words = TextEncoder(tokenizer_json())
    bits = ["the", " ", "  ", "\n", " word", "'s", "ing", " Ünï", "12", " a b c", "", "!? ", " x" * 50]
    for _ in range(30):
        tree = TokenTree("".join(draw.choices(bits, k=draw.choice([0, 3, 900]))), words)
        text = tree.text
        for _ in range(25):
            a = draw.randint(0, len(text))
            b = min(len(text), a + draw.choice([0, 0, 1, 5, 300, len(text)]))
            new = "".join(draw.choices(bits, k=draw.choice([0, 1, 4, 80])))
            tree.replace(a, b, new)
            text = text[:a] + new + text[b:]
            assert tree.text == text and tree.tokens == whole(text) and tree.sums[1, 0] == len(text)


def test_an_edit_encodes_only_its_surroundings():
    tree = TokenTree("some words of a long text " * 20_000, TextEncoder(tokenizer_json()))
    before = tree.encoded
    tree.replace(260_000, 260_005, "other")
    assert tree.encoded - before < 1000


def test_odd_rows(spark, whole):
    docs = spark.createDataFrame([(1, "one two three", 1), (2, None, 1), (3, "", 1), (4, "same", 1), (4, "same", 1), (None, "no id", 1)], "doc_id long, text string, seq int")
    edits = spark.createDataFrame(
        [(1, 1, 0, 3, "four"), (1, 0, 0, 0, "zero "), (2, 0, None, None, "new"), (3, 0, 5, 9, None), (4, 0, 4, 4, " again"), (None, 0, 0, 1, "x"), (77, 0, 0, 1, "x")],
        "doc_id long, seq int, start int, end int, new string",
    )
    rows = recount(docs, edits, tokenizer_json()).collect()
    want = [
        (1, whole("one two three"), whole("fouro one two three"), 2), (2, 0, whole("new"), 1), (3, 0, 0, 1), (4, whole("same"), whole("same"), 0),
        (4, whole("same"), whole("same again"), 1), (None, whole("no id"), whole("no id"), 0),
    ]
    assert sorted((tuple(r)[:4] for r in rows), key=str) == sorted(want, key=str)
    assert recount(docs.limit(0), edits, tokenizer_json()).count() == 0
    assert recount(docs, edits.limit(0), tokenizer_json()).count() == 6
