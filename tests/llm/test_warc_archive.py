import random

from churnlake.llm.staging import shared_folder
from churnlake.llm.warc_archive import digest, page_archive, read_archives, read_records, record, write_archives

DATE = "2026-01-01T00:00:00Z"


class File:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, n, at):
        return self.data[at : at + n]


def test_whole_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()
    first = {}
    for i, html in sorted(pages):
        first.setdefault(html or "", i)
    want = []
    for i, html in sorted(pages):
        raw, other = (html or "").encode(), first[html or ""]
        want.append((i, len(raw), digest(raw), "response" if other == i else "revisit", None if other == i else other))
    assert sorted(map(tuple, page_archive(spark, sf001).collect())) == want


def test_later_records_are_recovered_after_damage():
    """The damage is made up for this test: flipped bytes, a cut and foreign bytes."""
    draw = random.Random(4)
    parts = [record(i, f"http://a.example/{i}", draw.randbytes(draw.randint(0, 5000)), None, DATE) for i in range(40)]
    want, data, gaps = [], b"", 0
    for i, part in enumerate(parts):
        if i % 7 == 3:
            k = len(part) // 2
            part = draw.choice([part[:k] + bytes([part[k] ^ 255]) + part[k + 1 :], part[:k], part[5:]])
            gaps += 1
        elif i % 7 == 6:
            part += b"\x1f\x8b\x08 WARC/1.1 foreign bytes"
            gaps += 1
            want.append(i)
        else:
            want.append(i)
        data += part
    found = list(read_records(File(data)))
    assert [r[2]["warc-record-id"] for r in found if r[2]] == [f"<urn:page:{i}>" for i in want]
    assert len([r for r in found if r[2] is None]) == gaps
    assert [r[0] for r in found] == [0, *(r[1] for r in found[:-1])] and found[-1][1] == len(data)


def test_plain_records_and_version_lines():
    import gzip

    one, two = (gzip.decompress(record(i, None, b"<p>%d</p>" % i * 9, None, DATE)) for i in (1, 2))
    found = list(read_records(File(one[:-30] + two + one)))
    assert [r[2] and r[2]["warc-record-id"] for r in found] == [None, "<urn:page:2>", "<urn:page:1>"]
    assert list(read_records(File(b""))) == []
    assert [r[2] for r in read_records(File(b"no archive at all"))] == [None]


def test_odd_rows(spark):
    pages = spark.createDataFrame(
        [(4, "u\r\nX: y", "same", 1), (3, None, "same", 1), (3, None, "same", 1), (None, "v", "same", 1), (8, "w", None, 1), (9, "w", "", 1), (7, "w", "x" * 3_000_000, 1), (6, "data:," + "漢" * 100_000, "long url", 1)],
        "page_id long, url string, html string, first int",
    )
    folder = shared_folder(spark, "test-archives")
    rows = read_archives(write_archives(pages, folder), folder).collect()
    assert sorted((r.record_id[10:-1], r.record_type, r.refers_to, r.payload_bytes) for r in rows) == [
        ("", "revisit", "<urn:page:3>", 4), ("3", "response", None, 4), ("3", "response", None, 4), ("4", "revisit", "<urn:page:3>", 4),
        ("6", "response", None, 8), ("7", "response", None, 3_000_000), ("8", "response", None, 0), ("9", "revisit", "<urn:page:8>", 0),
    ]
    folder = shared_folder(spark, "test-archives")
    assert {r.record_type for r in read_archives(write_archives(pages, folder, least_bytes=10_000_000), folder).collect()} == {"response"}
    folder = shared_folder(spark, "test-archives")
    assert read_archives(write_archives(pages.limit(0), folder), folder).count() == 0
