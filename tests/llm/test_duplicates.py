import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomix.llm import shingle_links
from loomix.llm.components import connected_components
from loomix.llm.exact_copies import index_texts, local_depths
from loomix.llm.repeated_lines import remove_repeated_lines
from loomix.llm.repeated_passages import _leaves, _Runs, remove_repeated_passages
from loomix.llm.shingle_links import _dealt_grams, keep_one_of_each_group, link_documents
from tests.llm.rows import WORD, documents, frame


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_copies_match_brute_force(spark):
    rows = documents()
    found = by_id(index_texts(frame(spark, rows)))
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), doc_id))
    assert len(found) == len(rows)
    for plain, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), doc_id == keep)
            assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_exact_copies_with_tiny_buckets_and_null_ids(spark):
    df = frame(spark, [(None, "a b"), (5, "ab"), (4, "ba"), (5, "ab")])
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index_texts(df, bucket_entries=1).collect()}
    assert found == {(None, None, 3, True), (5, None, 3, False), (4, 4, 1, True)}  # the longer text stays


def test_directory_splits_only_overfull_buckets():
    assert local_depths({0: 9, 1: 1, 2: 1, 3: 1}, 2, 4) == [2, 2, 1, 1]
    assert local_depths({}, 3, 4) == [0] * 8


def cut_repeats(rows, split, size, join, skip=lambda run: False):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        parts = split(text)
        covered = set()
        for i in range(len(parts) - size + 1):
            run = tuple(parts[i:i + size])
            if skip(run):
                continue
            if run in seen:
                covered |= set(range(i, i + size))
            seen.add(run)
        out[doc_id] = (len(parts), len(covered), join.join(p for i, p in enumerate(parts) if i not in covered))
    return out


@pytest.mark.parametrize(("length", "crowded"), [(20, 100_000), (20, 1), (3, 100_000), (1, 100_000)])
def test_repeated_passages_match_brute_force(spark, length, crowded):
    rows = documents()
    found = by_id(remove_repeated_passages(frame(spark, rows), length, crowded))
    expected = cut_repeats(rows, lambda text: WORD.findall(text or ""), length, " ")
    assert {k: (r.n_words, r.n_removed, r.text) for k, r in found.items()} == expected


def test_runs_that_a_block_repeats_are_dealt_out_by_document():
    texts = pa.array([" ".join(f"w{i}" for i in range(60))] * 400)
    anchors = np.unique(_Runs(texts[:1], 20).anchors()[1]).view(np.int64).tolist()
    ids = pa.array(range(400), pa.int64())
    lists = pa.array([anchors] * 400, pa.list_(pa.int64())), pa.array([[]] * 400, pa.list_(pa.int64()))
    block = pa.RecordBatch.from_arrays([ids, texts, ids, *lists], names=["doc_id", "text", "uid", "anchors", "crowded"])
    sizes = {}
    for batch in _leaves(20, 16)(iter([block])):
        for group, starts in zip(batch.column("group").to_pylist(), batch.column("start").to_pylist(), strict=True):
            sizes[group] = sizes.get(group, 0) + len(starts) // 4
    assert sum(sizes.values()) == 400 * 41
    assert max(sizes.values()) <= 400 * 41 / 16


def test_repeated_lines_match_brute_force(spark):
    rows = documents()
    found = by_id(remove_repeated_lines(frame(spark, rows)))
    expected = cut_repeats(rows, lambda text: [] if text is None else text.split("\n"), 3, "\n", lambda run: not WORD.search("".join(run)))
    missing = next(doc_id for doc_id, text in rows if text is None)
    expected[missing] = (0, 0, None)
    assert {k: (r.n_lines, r.n_removed, r.text) for k, r in found.items()} == expected


def test_a_repeated_row_is_no_repeat_of_itself(spark):
    text = " ".join(f"w{i}" for i in range(30))
    twice = frame(spark, [(1, text), (1, text), (None, text)])
    assert sorted(r.n_removed for r in remove_repeated_passages(twice).collect()) == [0, 0, 30]


def near_groups(rows, n, least):
    sets = {}
    for doc_id, text in rows:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 100 * least * len(sets[a] | sets[b]) - 1e-6:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("n", "least", "block"), [(3, 0.9, 4000), (5, 0.8, 2), (1, 0.7, 4000)])
def test_near_copies_match_brute_force(spark, n, least, block):
    rows = documents()
    base = " ".join(f"v{i}" for i in range(60)).split()
    rows += [(1000 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 60, 4)]  # near copies of one text
    found = by_id(link_documents(frame(spark, rows), n, least, block))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == near_groups(rows, n, least)


def test_counts_of_shared_grams_are_dealt_out_by_set():
    texts = pa.array([f"a b c d{i} e{i} f{i}" for i in range(800)])
    batch = next(_dealt_grams(3, 0.5, 16)(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])))
    sizes = [len(x) // 16 for x in batch.column("counted").to_pylist()]
    assert sum(sizes) == 800 and max(sizes) <= 100


def test_a_cluster_of_many_blocks_is_linked_like_a_small_one(spark):
    base = [f"v{i}" for i in range(80)]
    rows = [(i, " ".join([*base[:i % 80], f"new{i}", *base[i % 80 + 1:]])) for i in range(240)]  # all alike
    far = [*base[:40], *(f"x{i}" for i in range(12)), *base[52:]]  # shares much with them, but not enough
    rows += [(1000 + i, " ".join([*far[:i], f"far{i}", *far[i + 1:]])) for i in range(0, 80, 4)]
    found = by_id(link_documents(frame(spark, rows), 1, 0.9, block=20))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == near_groups(rows, 1, 0.9)
    assert {r.component_id for r in found.values()} == {0, 1000}


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    text = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, text[0]), (2, text[0]), (2, text[1]), (3, text[2]), (3, text[2]), (4, ""), (4, ""), (None, text[1])]
    left = keep_one_of_each_group(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, left)) == [(1, text[0]), (2, text[1]), (3, text[2]), (4, ""), (4, "")]


def test_components_of_a_path_a_cycle_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("operator", [index_texts, remove_repeated_lines, remove_repeated_passages, link_documents])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(frame(spark, [(1, "a")]).where(F.lit(False))).count() == 0


def test_a_text_of_very_many_repeated_lines(spark):
    lines = [f"line {i % 5000}" for i in range(40_000)]
    table = frame(spark, [(1, "\n".join(lines)), (2, "\n".join(["new", *lines[:3], "end"]))])
    found = by_id(remove_repeated_lines(table))
    assert found[1].text.split("\n") == lines[:5000] and found[1].n_removed == 35_000
    assert found[2].text == "new\nend"


def cluster_sizes(monkeypatch):
    """A list that gets the size of each cluster that is searched."""
    sizes, link = [], shingle_links._links_of_clusters

    def seen(texts, clusters, *rest):
        sizes.extend(r["count"] for r in clusters.groupBy("cluster").count().collect())
        return link(texts, clusters, *rest)

    monkeypatch.setattr(shingle_links, "_links_of_clusters", seen)
    return sizes


def test_common_phrases_dont_join_clusters(spark, monkeypatch):
    rng = np.random.default_rng(4)
    phrases = [" ".join(f"common{i}x{j}" for j in range(8)) for i in range(20)]
    rows = []
    for i in range(60):  # made-up texts: pairs of near copies, each with some phrases that many have
        parts = [f"{' '.join(f'own{i}x{k}x{j}' for j in range(6))} {phrases[rng.integers(20)]}" for k in range(10)]
        rows += [(2 * i, " ".join(parts)), (2 * i + 1, " ".join(parts) + f" end{i}")]
    sizes = cluster_sizes(monkeypatch)
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=5, least=0.8).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found) and len(found) == 120
    assert sizes == [2] * 60


def test_a_rare_phrase_in_common_doesnt_join_clusters(spark, monkeypatch):
    rows = []
    for i in range(40):  # made-up texts: two near copies each, with half of their phrases from the texts before and after
        parts = [" ".join(f"part{k}x{j}" for j in range(8)) for k in range(10 * i, 10 * i + 20)]
        rows += [(2 * i, " ".join(parts)), (2 * i + 1, " ".join(parts) + f" end{i}")]
    sizes = cluster_sizes(monkeypatch)
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=3, least=0.9).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found) and len(found) == 80
    assert sizes == [2] * 40


def test_few_ngrams_are_dealt_to_few_groups_whatever_the_shuffles_have(spark, monkeypatch):
    groups, deal = [], shingle_links._dealt_grams
    monkeypatch.setattr(shingle_links, "_dealt_grams", lambda n, least, into: groups.append(into) or deal(n, least, into))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        link_documents(frame(spark, documents(n=8)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert groups == [1]
