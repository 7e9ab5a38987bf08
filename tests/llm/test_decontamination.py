import random

import numpy as np

from churnlake.llm.decontamination import PassageIndex, band_distance, codes, contamination, document_contamination, drop_contaminated, edit_budget, plain


def least_edits(passage, text):
    """Edit distance to the closest part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(draw, text, n):
    for _ in range(n):
        i = draw.randrange(len(text))
        text = draw.choice([text[:i] + text[i + 1 :], text[:i] + "z" + text[i:], text[:i] + "z" + text[i + 1 :]])
    return text


def words(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(n))


def test_search_finds_exactly_what_the_full_table_finds():
    draw = random.Random(3)
    items = [(i, words(draw, draw.randint(3, 30))) for i in range(12)]
    index = PassageIndex(items)
    found = 0
    for _ in range(60):
        i, passage = draw.choice(items)
        text = words(draw, 20) + " " + edited(draw, passage, draw.randint(0, 2 + len(passage) // 8)) + " " + words(draw, 20)
        want = {i: d for i, p in items if (d := least_edits(p, plain(text))) <= edit_budget(len(p))}
        assert {i: edits for i, _, edits in index.search(text)} == want
        found += len(want)
    assert found > 20


def test_band_alignment_at_the_ends_of_the_text():
    passage, text = codes("abcdefghij"), codes("cdefghijk")
    assert band_distance(passage, text, -3, 3, 5)[0] == 2
    assert band_distance(passage, codes("xxabcdefgh"), 0, 4, 5) == (2, 2)
    assert band_distance(passage, np.empty(0, np.uint32), -2, 2, 3)[0] == 4


def test_odd_rows(spark):
    passage = "It was a bright cold day in the valley and the clocks of the town struck thirteen at noon."
    items = spark.createDataFrame([(1, passage), (2, passage), (3, None), (4, "short"), (None, passage), (5, "")], "item_id long, text string")
    rows = [(1, "Before. " + passage.upper().replace(" ", "\n") + " After."), (2, None), (3, ""), (4, passage[:40]), (4, passage), (None, "one two " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", "text", contamination("text", items).alias("hits")).collect()
    assert [[tuple(h) for h in r.hits] for r in got] == [[(1, 1, 0), (2, 1, 0)], [], [], [], [(1, 0, 0), (2, 0, 0)], [(1, 2, 0), (2, 2, 0)]]
    assert drop_contaminated(docs, items).count() == 3
    assert drop_contaminated(docs, items.limit(0)).count() == 6
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_long_text_is_searched_to_its_end(spark):
    passage = words(random.Random(5), 30)
    index = PassageIndex([(7, passage)])
    text = "xyz uvw " * 124_990 + passage + " tail"
    assert index.search(text) == [(7, 249_980, 0)]


def test_whole_table_holds_every_verbatim_passage(spark, sf001):
    found = {(r.doc_id, r.item_id) for r in document_contamination(spark, sf001).collect()}
    docs = [(d, plain(t)) for d, t in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [(i, plain(t)) for i, t in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    assert {(d, i) for d, t in docs for i, p in items if p in t} <= found


def test_quotes_of_fifty_words_from_long_passages():
    draw = random.Random(11)
    passage = words(draw, 400)
    index = PassageIndex([(1, words(draw, 60)), (2, passage), (3, words(draw, 45))])
    parts = passage.split(" ")
    for start in range(0, 351, 13):
        quote = edited(draw, " ".join(parts[start : start + 50]), 4)
        assert [i for i, _, _ in index.search(words(draw, 30) + " " + quote + " " + words(draw, 30))] == [2]
    assert index.search(words(draw, 500)) == [] and index.search("x " + passage) == [(2, 1, 0)]
