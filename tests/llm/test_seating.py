import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomix.llm.seating import score_texts, seat
from tests.llm.rows import documents, frame


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def scores(spark, rows, held=lambda i: i % 5 == 1):
    table = frame(spark, [(i, text) for i, (_, text) in enumerate(rows)]).withColumn("held", F.expr("doc_id % 5 = 1"))
    return {r.doc_id: r for r in score_texts(table, F.col("held")).collect()}


def test_counts_and_base_score_against_brute_force(spark):
    rows = documents()
    found = scores(spark, rows)
    counts = Counter(t for i, (_, text) in enumerate(rows) if i % 5 != 1 for t in tokens(text))
    n, known = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for i, (_, text) in enumerate(rows):
        words = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (known + 1))) for t in words)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 1, len(words), sum(t in counts for t in words), n)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0


def test_text_with_order_is_foretold_better_than_by_single_words(spark):
    rng = random.Random(1)
    follow = {i: [rng.randrange(200) for _ in range(4)] for i in range(200)}

    def text():
        at, out = rng.randrange(200), []
        for _ in range(150):
            at = rng.choice(follow[at])
            out.append(f"w{at}")
        return " ".join(out)

    found = scores(spark, [(i, text()) for i in range(400)])
    held = [r for r in found.values() if r.held_out]
    known = -math.log10(200) - 149 * math.log10(4) - math.log10(150)  # of a text, to one who knows the rule
    assert 1.05 * known < sum(r.score for r in held) / len(held) and sum(r.base_score for r in held) / len(held) < 2.5 * known


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    learned = "a b a c a b b c a"
    words = ["a", "b", "c", "unseen"]
    rows = [(0, learned), (1, ""), *[(i, learned) for i in (2, 3, 4, 5)], (6, "a")]
    rows += [(i, f"{words[i // 5 % 4]} {words[i // 20 % 4]}" if i % 5 == 1 else learned) for i in range(7, 100)]
    found = scores(spark, rows)
    chance = {tuple(tokens(text)[:-1]): 10 ** found[i].score for i, (_, text) in enumerate(rows) if i % 5 == 1}
    assert 0 < sum(chance.values()) < 1


def test_number_of_tables_follows_the_seating_process():
    rng = np.random.default_rng(0)
    tables = seat(np.full(20_000, 20), np.full(20_000, 2.0), 0.0, rng)
    assert tables.mean() == pytest.approx(1 + sum(2 / (2 + i) for i in range(1, 20)), rel=0.02)
    many = seat(np.full(2000, 5000), np.full(2000, 2.0), 0.0, rng)
    assert many.mean() == pytest.approx(1 + sum(2 / (2 + i) for i in range(1, 5000)), rel=0.05)
    assert seat(np.array([0, 1]), np.ones(2), 0.5, rng).tolist() == [0, 1]


def test_no_rows_and_nothing_to_learn_from(spark):
    table = frame(spark, documents()[:3])
    assert score_texts(table.limit(0), F.lit(False)).collect() == []
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in score_texts(table, F.lit(True)).collect())
