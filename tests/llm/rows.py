"""Small tables of made-up documents, with rows that are odd in every way the operators must bear."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, uid string, score string, row int"


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(n)]


def documents(seed=3, n=60):
    """(doc_id, text): random texts, copies, near copies, shared passages and lines, and odd texts."""
    rng = random.Random(seed)
    shared = words(rng, 40)
    lines = [" ".join(words(rng, 4)) for _ in range(6)]
    texts = []
    for i in range(n):
        own = words(rng, rng.randint(30, 120))
        if i % 4 == 0:
            own[10:10] = shared
        text = " ".join(own)
        if i % 5 == 0:
            text = "\n".join([text, *lines, text[:20]])
        texts.append(text)
    texts += [texts[0], texts[0] + " x", texts[1].replace(" ", "\n\t "), texts[2].upper()]
    texts += [" ".join(texts[3].split()[:-1]), "a " * 300, "", None, " \n\t", "\n\n\n\n\n", "x", "one two", " \x1f é \x00 日本", "w" * 70_000]
    return [(i * 3 - 5, text) for i, text in enumerate(texts)]


def frame(spark, rows, lang="en", source=None):
    """The documents with columns whose names operators use themselves."""
    full = [(doc_id, text, lang, source(doc_id) if source else "s", 7, "u", "z", 1) for doc_id, text in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
