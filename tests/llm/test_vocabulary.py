import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.llm.token_blocks import tokenizer_json
from churnlake.llm.vocabulary import TextEncoder, groups

BITS = [
    " ", "  ", "\n", "\t", "\r", "\u00a0", "\u3000", "\x1c", "\x85", "\u180e", "\u200b", "a", "don't", "Ünï", "12", "!?", "'s", ".", "<|", "don", "ª", "²", "_",
    "Жук", "й", "日本", "😀", "<|endoftext|>", "\0", "ÿ", "Ā", "ΣΑΣ", "İx", "e\u0301", "\u0301", "The", "THE",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def words(request):
    return TextEncoder(tokenizer_json(name=request.param))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(BITS), max_size=12).map("".join), max_size=4))
def test_ids_equal_the_tokenizer(words, texts):
    got = [ids.tolist() for ids in words.encode(texts).split()]
    assert got == [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_groups_keep_every_text(monkeypatch):
    monkeypatch.setattr("churnlake.llm.vocabulary.GROUP_SIZE", 5)
    texts = ["abc", None, "defghij", "", "k"]
    assert list(groups(texts)) == [["abc", "", "defghij"], ["", "k"]] and list(groups([])) == []
