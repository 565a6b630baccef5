"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from roadpulse.llm import components, ngram_join
from tests.llm.conftest import prose


def all_pairs_components(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    label = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed = changed or label[a] != label[b]
            label[a] = label[b] = low
    return {i: (len(sets[i]), sum(i in link for link in links), label[i]) for i in sets}


@pytest.mark.parametrize("width, percent, group", [(3, 90, 1024), (5, 80, 8)])
def test_components_match_all_pairs(spark, monkeypatch, width, percent, group):
    """Copies around the threshold, so that many pairs of a group do not link; small groups are dealt into parts."""
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", group)
    pick, texts = random.Random(1), []
    for base in range(4):
        for _ in range(30):
            words = prose(base, 150).split()
            for _ in range(pick.randrange(5)):
                words[pick.randrange(150)] = pick.choice(["changed", "Other", "word"])
            texts.append(" ".join(words))
    texts += [None, "", "  ", "Same", "same", "one two", "ONE two", *(prose(100 + i, 60) for i in range(20)), prose(0, 150).upper()]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in ngram_join.near_duplicate_components(docs, width, percent).collect()}
    want = all_pairs_components(rows, width, percent)
    assert got == want
    kept = [r["doc_id"] for r in ngram_join.keep_one_of_each(docs, width, percent).collect()]
    assert sorted(kept) == sorted({component for *_, component in want.values()})


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = ngram_join.near_duplicate_components(odd_docs)
    assert found.count() == odd_docs.count()
    kept = ngram_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    # Documents 5 and 6 have the same text; those without words and those without an id stay.
    rows = kept.collect()
    assert {r["doc_id"] for r in rows} == {None, 0, 1, 2, 3, 4, 5, 7, 8, 9}
    # Three of the four rows with one text go, whether they repeat an id or not.
    assert len(rows) == odd_docs.count() - 3
    assert ngram_join.near_duplicate_components(no_docs).count() == ngram_join.keep_one_of_each(no_docs).count() == 0


def test_one_row_stays_of_copies_with_null_or_repeated_ids(spark):
    rows = [(None, prose(1, 60), i % 2) for i in range(9)] + [(4, prose(2, 60), i % 2) for i in range(9)]
    rows += [(None, prose(3, 60), 0), (8, prose(3, 60), 0), (None, prose(3, 60).upper(), 1), (None, None, 0), (None, None, 0), (4, " ", 0), (4, " ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key_a int").repartition(4)
    kept = [(r["doc_id"], (r["text"] or " ").split(" ")[0]) for r in ngram_join.keep_one_of_each(docs).collect()]
    first = [prose(i, 60).split(" ")[0] for i in (1, 2, 3)]
    assert sorted(kept, key=str) == sorted([(None, first[0]), (4, first[1]), (8, first[2]), (None, ""), (None, ""), (4, ""), (4, "")], key=str)


def test_documents_with_many_common_ngrams_are_paired_once(spark):
    text = prose(8, 300)
    docs = spark.createDataFrame([(i, f"{text} ending{i}") for i in range(12)], "doc_id long, text string")
    nodes = ngram_join.in_components(ngram_join.document_sets(docs, 3), None)
    postings = ngram_join.prefix_postings(docs, 3, 90, ngram_join.shingle_frequencies(docs, 3))
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    # Without it the n-grams stay in several tasks, as those of a large table do.
    spark.conf.set(adaptive, "false")
    try:
        pairs = ngram_join.pairs_across(ngram_join.in_components(postings, None), nodes, 90).collect()
    finally:
        spark.conf.set(adaptive, before)
    assert len(pairs) == len(set(pairs)) == 12 * 11 // 2


def test_pairs_whose_rarest_ngrams_differ_are_made_once(spark):
    text = prose(8, 300)
    # Two documents each begin alike, so their rarest common n-grams are not those of the other ten.
    docs = spark.createDataFrame([(i, f"start{i // 2} {prose(20 + i // 2, 6)} {text} end{i}") for i in range(12)], "doc_id long, text string")
    nodes = ngram_join.in_components(ngram_join.document_sets(docs, 3), None)
    postings = ngram_join.prefix_postings(docs, 3, 90, ngram_join.shingle_frequencies(docs, 3))
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        pairs = ngram_join.pairs_across(ngram_join.in_components(postings, None), nodes, 90).collect()
    finally:
        spark.conf.set(adaptive, before)
    assert len(pairs) == len(set(pairs)) == 12 * 11 // 2


def test_equal_texts_are_posted_once_by_a_task(spark):
    docs = spark.createDataFrame([(i, prose(i % 2, 80)) for i in range(40)], "doc_id long, text string").coalesce(1)
    postings = ngram_join.prefix_postings(docs, 3, 90, ngram_join.shingle_frequencies(docs, 3))
    assert postings.count() == postings.distinct().count()


def test_dense_groups_go_through_the_rounds_as_few_edges(spark, monkeypatch):
    by_rounds, edges_seen = components._components_by_rounds, []

    def counted(links):
        edges_seen.append(links.count())
        return by_rounds(links)

    monkeypatch.setattr(components, "_components_by_rounds", counted)
    everyone = [(a, b) for a in range(10, 40) for b in range(10, a)]
    # 9 is nearest to 1 and 8 to 2, so only their own edge joins the two halves of this chain.
    chain = [(1, 9), (9, 8), (8, 2), (7, 7)]
    found = components.connected_components(spark.createDataFrame(everyone + chain, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in (1, 2, 8, 9)] + [(i, 10) for i in range(10, 40)]
    assert max(edges_seen) <= 29 + 2
