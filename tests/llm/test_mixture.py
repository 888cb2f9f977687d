import pytest

from loomix.llm.mixture import mix_sources, take_mix
from tests.llm.rows import WORD, documents, frame

WEIGHTS = [3.0, 1.0, 2.0]


def targets(sizes, share, epochs):
    """Give the budget out by weight again and again, until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, out, still = share * sum(sizes.values()), {}, set(names)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if weight[s] * level >= epochs * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in still}
        out |= {s: epochs * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        still -= full
    return out


def source(doc_id):
    return None if doc_id % 7 == 0 else "big" if doc_id % 2 else f"é{doc_id % 5}"


def test_each_source_gets_its_target(spark):
    rows = documents()
    found = mix_sources(frame(spark, rows, source=source), WEIGHTS, 1.5, 2).collect()
    size = {doc_id: len(WORD.findall(text or "")) for doc_id, text in rows}
    assert {r.doc_id: r["size"] for r in found} == size
    sums = {}
    for doc_id, n in size.items():
        sums[source(doc_id)] = sums.get(source(doc_id), 0) + n
    for name, target in targets(sums, 1.5, 2).items():
        own = [r for r in found if r.source == name]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sums[name]
        assert abs(sum(r.taken for r in own) - target) <= 0.5
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)


def test_reruns_over_other_partitions_agree(spark):
    docs = frame(spark, documents(), source=source)
    first, again = (sorted((r.doc_id, r.taken) for r in mix_sources(d, WEIGHTS).collect()) for d in (docs, docs.repartition(7)))
    assert first == again


def test_copies_hold_the_words_taken(spark):
    docs = frame(spark, documents(), source=source)
    taken = {r.source: 0 for r in docs.collect()}
    for r in take_mix(docs, WEIGHTS, 1.5).collect():
        taken[r.source] += len(WORD.findall(r.text))
    plan = {r.source: r.target for r in mix_sources(docs, WEIGHTS, 1.5).collect()}
    assert all(abs(taken[s] - plan[s]) <= 0.5 for s in plan)
    assert take_mix(docs, WEIGHTS).columns == docs.columns


def test_empty_and_wordless_tables(spark):
    docs = frame(spark, [(1, ""), (2, None)])
    assert {(r["size"], r.target, r.taken) for r in mix_sources(docs, WEIGHTS).collect()} == {(0, 0.0, 0)}
    assert mix_sources(docs.where("false"), WEIGHTS).count() == 0


def test_equal_rows_have_a_share_each(spark):
    rows = [(1, "a b c d e f")] * 500 + [(i, "a b c d e f") for i in range(2, 502)]
    docs = frame(spark, rows)
    taken = sum(len(WORD.findall(r.text)) for r in take_mix(docs, WEIGHTS, share=0.5).collect())
    assert taken == 3000
