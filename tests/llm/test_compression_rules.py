import random
import re
import string
from collections import Counter

import zstandard

from churnlake.llm.compression_rules import LEVEL, compression, document_quality, keep_good, measure, repeated_words

# From the Universal Declaration of Human Rights and the Apache License 2.0.
HINDI = """
सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतंत्रता और समानता प्राप्त है। उन्हें बुद्धि और अंतरात्मा की
देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। प्रत्येक व्यक्ति को जीवन, स्वाधीनता और वैयक्तिक
सुरक्षा का अधिकार है। कोई भी गुलामी या दासता की हालत में न रखा जाएगा, गुलामी प्रथा और गुलामों का व्यापार अपने सभी
रूपों में निषिद्ध होगा। किसी को भी शारीरिक यातना न दी जाएगी और न किसी के भी प्रति निर्दय, अमानुषिक या अपमानजनक व्यवहार
होगा। हर किसी को हर जगह कानून की निगाह में व्यक्ति के रूप में स्वीकृति पाने का अधिकार है। कानून की निगाह में सभी समान
हैं और सभी बिना भेदभाव के समान कानूनी सुरक्षा के अधिकारी हैं। किसी को भी मनमाने ढंग से गिरफ्तार, नजरबंद या देश से
निकाला न जाएगा।
"""
LICENCE = """
4. Redistribution. You may reproduce and distribute copies of the Work or Derivative Works thereof in any medium, with
or without modifications, and in Source or Object form, provided that You meet the following conditions: (a) You must
give any other recipients of the Work or Derivative Works a copy of this License; and (b) You must cause any modified
files to carry prominent notices stating that You changed the files; and (c) You must retain, in the Source form of
any Derivative Works that You distribute, all copyright, patent, trademark, and attribution notices from the Source
form of the Work, excluding those notices that do not pertain to any part of the Derivative Works; and (d) If the Work
includes a "NOTICE" text file as part of its distribution, then any Derivative Works that You distribute must include
a readable copy of the attribution notices contained within such NOTICE file, excluding those notices that do not
pertain to any part of the Derivative Works, in at least one of the following places: within a NOTICE text file
distributed as part of the Derivative Works; within the Source form or documentation, if provided along with the
Derivative Works; or, within a display generated by the Derivative Works, if and wherever such third-party notices
normally appear. The contents of the NOTICE file are for informational purposes only and do not modify the License.
"""


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def test_measures_agree_with_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        rows = document_quality(spark, folder).collect()
        want = sorted((d.doc_id, *brute(d.text)) for d in docs)
        assert sorted(tuple(r)[:7] for r in rows) == want
        assert not any(r.kept and r.base_failed for r in rows)


def test_repeats_of_few_words():
    assert repeated_words([]) == 0
    assert repeated_words([b"a"] * 3) == 0
    assert repeated_words([b"a"] * 4) == 4
    assert repeated_words(b"a b c x a b c".split()) == 6


def test_prose_stays_and_repetitive_or_random_text_goes(spark):
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(3000)]
    prose = " ".join(draw.choices(vocabulary, k=900))
    encoded = " ".join("".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(200))
    counted = "\n".join(f"item {i} of the list has been added to the basket" for i in range(400))
    rows = [(1, prose, "a"), (2, encoded, "b"), (3, counted, "c"), (4, None, "d"), (5, "", "e"), (1, prose, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(tuple(r) for r in keep_good(docs).collect()) == [(1, prose, "a"), (1, prose, "a")]
    assert keep_good(docs.limit(0)).count() == 0


def test_chunks_cover_the_end_of_the_text():
    seen = []
    squeeze = lambda b: seen.append(b) or b
    compression(bytes(range(250)) * 40, squeeze, 4096)
    assert [len(s) for s in seen] == [10_000, 4096, 4096, 4096]
    assert seen[-1] == (bytes(range(250)) * 40)[-4096:]


def test_real_prose_that_compresses_well_stays_and_symbols_go():
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    kept = lambda text: measure(text, squeeze)[6]
    assert kept(HINDI) and kept(LICENCE)
    assert not kept(LICENCE.replace(" ", "$$$ "))


def test_random_words_of_any_number_go():
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    draw = random.Random(3)
    for symbols in ("0123456789abcdef", string.ascii_letters + string.digits + "+/"):
        for size in (4, 8, 32):
            for count in (50, 100, 200, 500, 1000, 2000):
                text = " ".join("".join(draw.choices(symbols, k=size)) for _ in range(count))
                assert not measure(text, squeeze)[6], (symbols, size, count)
