import numpy as np

from churnlake.llm.language_id import WINDOW, ByteNetwork, document_languages, hash_limit, learn, predicted, windows


def test_held_out_accuracy_on_whole_table(spark, sf001):
    rows = document_languages(spark, sf001).collect()
    lang = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect())
    held = [r for r in rows if r.held_out and lang[r.doc_id]]
    assert len(rows) == len(lang) and len(held) > 250
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_gradients_agree_with_differences():
    draw = np.random.default_rng(0)
    network = ByteNetwork.untrained(["a", "b", "c"])
    for name, value in list(vars(network).items())[1:]:
        setattr(network, name, [v.astype(np.float64) for v in value] if isinstance(value, list) else value.astype(np.float64))
    x, target = draw.integers(0, 256, (4, 40)).astype(np.uint8), np.array([0, 1, 2, 1])
    loss = lambda: -network.log_shares(x, network.tables())[np.arange(4), target].mean()
    for value, gradient in zip(network.parameters(), network.gradients(x, target)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = value[at]
        value[at] = kept + 1e-5
        above = loss()
        value[at] = kept - 1e-5
        assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-4
        value[at] = kept


def test_windows_cover_the_whole_text():
    raw = bytes(range(1, 256)) * 3
    assert windows(raw).tobytes().rstrip(b"\0") == raw
    assert windows(b"").shape == (1, WINDOW)


def test_odd_rows(spark):
    rows = [(i, "the cat sat on the mat and then it ran away" if i % 2 else "der Hund lief über die Straße und bellte laut", "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, None, None), (1, None, "fr"), (2, "", "fr")], "doc_id long, text string, lang string")
    network = learn(docs)
    assert network.languages == ["de", "en"]
    asked = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the mat and the cat " * 20_000,)], "text string")
    got = [r.p for r in asked.select(predicted("text", network, spark).alias("p")).collect()]
    assert [tuple(p) for p in got[:3]] == [("und", 0.0)] * 3 and got[3].lang == "en"
    nothing = learn(docs.limit(0))
    assert asked.select(predicted("text", nothing, spark).alias("p")).where("p.lang <> 'und'").count() == 0


def test_a_language_of_any_size_is_sampled():
    for count in (1, 3000, 10**10, 10**13):
        expected = (hash_limit(3000, count) + 1) / 2**63 * count
        assert abs(expected - min(3000, count)) < 1e-3 * count**0.5 + 1e-3
