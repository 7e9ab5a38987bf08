import random
import re

import xxhash

from churnlake.llm.components import component_roots
from churnlake.llm.simhash_dedup import close_links, document_near_duplicates, drop_near_duplicates, fingerprint


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, bits=2):
    """Group number of each value: values within so many bits, and chains of them, share one."""
    group = {}
    for p in prints:
        if p not in group:
            group[p], open_ = p, [p]
            while open_:
                a = open_.pop()
                for b in prints:
                    if b not in group and (a ^ b).bit_count() <= bits:
                        group[b] = p
                        open_.append(b)
    return group


def partition(pairs):
    groups = {}
    for node, root in pairs:
        groups.setdefault(root, set()).add(node)
    return sorted(map(sorted, groups.values()))


def test_fingerprints(sf001, spark):
    texts = ["", None, " \t", "One", "one two", "A b C d", "É É é x y z", "a b c " * 50]
    texts += [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(60).collect()]
    assert [fingerprint(t) for t in texts] == [brute_print(t) for t in texts]


def test_links_join_what_brute_force_joins(spark):
    draw = random.Random(2)
    centre = draw.getrandbits(64)
    prints = {draw.getrandbits(64) for _ in range(200)} | {0, centre}
    crowd = {centre ^ sum(1 << b for b in draw.sample(range(16), draw.randint(0, 5))) for _ in range(700)}  # fills single index entries
    for p in list(prints)[:80]:
        for _ in range(3):
            p ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(p)
    prints = sorted(prints | crowd)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = close_links(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 64 for a, b in links)
    got = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    want = [g for g in partition((signed(n), r) for n, r in brute_groups(prints).items()) if len(g) > 1]
    assert partition(got) == want


def test_components_of_a_path_a_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3), (8, 7), (7, 8)]
    got = component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 7) for i in range(7, 60)] + [(i, 100) for i in range(100, 141)]
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_whole_table(spark, sf001):
    rows = document_near_duplicates(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    prints = {d.doc_id: fingerprint(d.text) for d in docs}
    group = brute_groups(sorted(set(prints.values())))
    least = {}
    for i, p in prints.items():
        least[group[p]] = min(i, least.get(group[p], i))
    assert sorted(map(tuple, rows)) == sorted((i, f"{p:016x}", least[group[p]]) for i, p in prints.items())


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (9, "other words stand here", 3), (None, text, 4), (5, None, 5), (4, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=lambda r: r[2]) == [rows[1], rows[3], rows[4], rows[6]]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
