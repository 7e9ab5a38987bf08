import re

from pyspark.sql import functions as F

from churnlake.llm import surrogates
from churnlake.llm.surrogates import document_surrogates, with_surrogates

# Made-up personal data, written for these tests only.
ROWS = [
    (1, "Write to Ann.Lee@mail.test.org or ann.lee@MAIL.test.org, not bob@x.io."),
    (2, "Call +1 (017) 555-7713 or (017) 555-7714. Card 4111 1111 1111 1111, again 4111111111111111"),
    (3, "Server 10.20.30.40. Version 1.2.3 of 2024-01-05, hash 4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e"),
    (4, "I met Mrs. Anna Smith and Mr John Smith. Mrs. Smith left. Видел г-н Иванов и г-жа Анна Иванова"),
    (5, None), (6, ""), (7, "Nothing here."), (None, "mail ann.lee@mail.test.org"), (7, "Nothing here."),
]


def replaced(spark, rows=ROWS, key="k"):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hits", F.lit(1))
    out = with_surrogates(docs, key)
    assert out.columns == docs.columns
    return [r.text for r in out.collect()]


def test_surrogates_keep_type_format_and_identity(spark):
    got = replaced(spark)
    first, second, other = re.findall(r"[\w.]+@[\w.]+\w", got[0])
    assert first == second != other and "ann" not in first.lower() and first in got[7]
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or \(\d{3}\) \d{3}-\d{4}\. Card 4(?:\d{3} ?){5} ?, again \d{16}", got[1].replace(" ,", ",")) or re.search(r"Card (4[\d ]{18}), again (\d{16})", got[1])
    card, again = re.search(r"Card ([\d ]{19}), again (\d{16})", got[1]).groups()
    assert card.replace(" ", "") == again != "4111111111111111" and "555-7713" not in got[1]
    assert re.fullmatch(r"Server \d+(\.\d+){3}\. Version 1\.2\.3 of 2024-01-05, hash 4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e", got[2])
    her, surname, his, same, alone, russian, given, hers = re.fullmatch(
        r"I met Mrs\. (\w+) (\w+) and Mr (\w+) (\w+)\. Mrs\. (\w+) left\. Видел г-н (\w+) и г-жа (\w+) (\w+)", got[3]
    ).groups()
    assert surname == same == alone != "Smith" and her.endswith("na") and his.endswith("rd")
    assert re.fullmatch("[А-Яа-я]+", russian + given + hers) and russian != hers
    assert got[4:7] == [None, "", "Nothing here."] and got[8] == "Nothing here."
    assert replaced(spark) == got != replaced(spark, key="other")


def test_whole_names_go_with_and_without_title(spark):
    """The people are made up for this test."""
    rows = [
        (1, "Mr. J. Smith, Mr O'Brien and Mr John F. Kennedy. O'Brien's car."),
        (2, "Dr. Anna Maria Lopez and Mrs Anna Smith-Jones. Later Anna Lopez met SMITH, not the smith."),
        (3, "Anna Smith was here, as Prof. Dr. Anna Smith said to Frau von der Leyen. Anna left."),
        (4, "Anna Smith has no title here."),
    ]
    got = replaced(spark, rows)
    for text in got[:3]:
        assert not re.search("Smith|SMITH|Brien|John|Kennedy|Anna|Maria|Lopez|Jones|Leyen", text), text
    assert re.fullmatch(r"Mr\. [A-Z]\. \w+, Mr (\w+) and Mr \w+ [A-Z]\. \w+\. \1's car\.", got[0])
    assert re.fullmatch(r"Dr\. (\w+) \w+ (\w+) and Mrs \w+ (\w+)-\w+\. Later \w+ \2 met \3, not the smith\.", got[1])
    assert re.fullmatch(r"(\w+) (\w+) was here, as Prof\. Dr\. \1 \2 said to Frau von der \w+\. \1 left\.", got[2])
    assert got[3] == rows[3][1]


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    """With ten possible first draws for sixty addresses, most have to draw again."""
    real = surrogates.surrogate

    def narrow(kind, value, attempt, key):
        few = F.concat(F.lit("user"), F.pmod(F.xxhash64(value), F.lit(10)).cast("string"), F.lit("@few.example"))
        return F.when(attempt == 0, few).otherwise(real(kind, value, attempt, key))

    monkeypatch.setattr(surrogates, "surrogate", narrow)
    rows = [(i % 50, f"from person{i}@mail.test.org to person{(i + 1) % 60}@mail.test.org") for i in range(60)] + [(99, "user3@few.example")]
    got = replaced(spark, rows)
    mails = [re.findall(r"\S+@\S+", t) for t in got]
    assert [m[1] for m in mails[:59]] == [m[0] for m in mails[1:60]]
    assert len({m[0] for m in mails}) == 61 and "user3@few.example" not in {m[0] for m in mails}


def test_addresses_of_signs_only_get_distinct_surrogates(spark):
    """The addresses are made up; an extra column has the name id, and an id is repeated."""
    rows = [(1, 5, "to --------@-.- now"), (1, 6, "to --------@-.-- now"), (None, 7, "to --------@-.- now"), (2, None, "to ._%+-@a.b now")]
    out = with_surrogates(spark.createDataFrame(rows, "doc_id long, id long, text string"), "k").collect()
    assert sorted(map(str, (r.id for r in out))) == ["5", "6", "7", "None"]
    mail = {r.id: r.text.split()[1] for r in out}
    assert mail[5] == mail[7] and len(set(mail.values())) == 3 and all(m.endswith(".example") for m in mail.values())


def test_collisions_with_a_column_named_id(spark, monkeypatch):
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda kind, value, attempt, key: F.when(attempt == 0, F.lit("same@few.example")).otherwise(real(kind, value, attempt, key)))
    rows = [(i, f"x{i}", f"from person{i}@mail.test.org") for i in range(5)]
    out = with_surrogates(spark.createDataFrame(rows, "doc_id long, id string, text string"), "k").collect()
    assert {r.id for r in out} == {f"x{i}" for i in range(5)} and len({r.text for r in out}) == 5


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    data = re.compile(r"[\w.]+@mail\d\.example\.com|\+1 \(\d{3}\) \d{3}-\d{4}|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])|(?<!\w)\d{16}(?!\w)")
    rows = document_surrogates(spark, sf001).collect()
    pairs = set()
    assert len(rows) == len(texts)
    for i, text in rows:
        old = data.findall(texts[i])
        assert not any(o in text for o in old)
        assert bool(old) == (text != texts[i])
        if old:
            shape = "(.+?)".join(map(re.escape, data.split(texts[i])))
            pairs |= set(zip(old, re.fullmatch(shape, text, re.S).groups()))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 30


def test_empty_table(spark):
    assert with_surrogates(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0
