import re
from collections import Counter

from loomix.llm.phrases import mine_phrases
from tests.llm.rows import documents, words

SCHEMA = "text string, lang string, n int, ids string, word string, score int, one string"


def brute_force(rows, least, within, top):
    counts = {}
    for text, lang in rows:
        f = counts.setdefault("und" if lang is None else lang, Counter())
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            w = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        longest = Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= least:
                for pair in (p[:2], p[1:]):
                    longest[pair] = max(longest[pair], c)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and longest[p] and 100 * longest[p] >= within * a):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def check(spark, rows, least=3, within=50, top=2000):
    table = spark.createDataFrame([(t, lang, 1, "a", "b", 2, "c") for t, lang in rows], SCHEMA).repartition(3)
    found = mine_phrases(table, least, within, top).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least, within, top)
    return found


def test_equal_to_counting_every_phrase(spark):
    texts = [text for _, text in documents()]
    rows = [(t, ["en", "de", None, "und", ""][i % 5]) for i, t in enumerate(texts)]
    rows += [("The end, the end. THE END!the end\vof it\tall  the end of it", "en")] * 4
    assert len(check(spark, rows)) > 100


def test_a_long_passage_that_never_varies_and_a_ring(spark):
    import random
    passage = " ".join(f"w{i}" for i in range(200))
    ring = "x y z " * 30
    few = [" ".join(words(random.Random(i), 200, "ab")) for i in range(8)]
    rows = [(passage, "en")] * 5 + [(passage + " w0", "fr"), (passage, "fr")] * 2 + [(ring, "en"), (ring, "fr")] + [(t, "en") for t in few]
    check(spark, rows)
    check(spark, rows, within=90, top=7)


def test_no_rows_and_no_phrases(spark):
    assert check(spark, []) == []
    assert check(spark, [("one two", "en"), (None, None), ("", "en")]) == []
