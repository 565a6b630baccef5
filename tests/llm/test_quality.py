"""Importance resampling, quality rules and toxicity on made-up documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import importance_resampling, quality_rules, toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def marked(spark):
    """240 texts of which every fourth is junk; ids below 160 are labelled."""
    texts = [prose(i, 800) if i % 4 else " ".join(w + "%%%" for w in prose(i, 800).split()) for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(160)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_both_selections_keep_good_and_reject_junk_without_labels(marked):
    docs, labels = marked
    judged = quality_rules.judge(docs, labels).where("doc_id >= 160").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in judged)
    drawn = importance_resampling.resample(docs, labels, share=0.75).where("doc_id >= 160").collect()
    assert sum(r["kept"] == (r["doc_id"] % 4 > 0) for r in drawn) >= 78


def test_the_cut_is_the_kth_largest_key(spark):
    values = [math.sin(i) * 10 ** (i % 7) for i in range(5000)] + [3.0] * 50
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 17, 2500, 5049):
        assert importance_resampling.largest_keys_cut(keys, k) == sorted(values, reverse=True)[k - 1]
    assert importance_resampling.largest_keys_cut(keys, 6000) == -math.inf


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_plain_python(spark, odd_docs):
    more = ["a b c a b c a b c", "x x x x", "l1\nl1\n \n\nl1 |#", "a b c d a b c e b c d"]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(more)), "doc_id long, text string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.with_text_statistics(docs).collect():
        assert tuple(row[n] for n in names) == statistics(row["text"]), (row["text"] or "")[:80]


def test_odd_and_empty_tables(odd_docs, no_docs, no_labels):
    for docs in (odd_docs, no_docs):
        count = docs.count()
        drawn = importance_resampling.resample(docs, no_labels)
        assert drawn.where("kept").count() == count
        assert importance_resampling.keep_resampled(docs, no_labels).columns == docs.columns
        judged = quality_rules.judge(docs, no_labels)
        assert judged.count() == count and judged.where("kept AND n_words < 50").count() == 0
        assert quality_rules.keep_by_rules(docs, no_labels).columns == docs.columns
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, no_labels))
        assert scores.where("score BETWEEN 0 AND 1").count() == count


def test_toxicity_finds_insults_and_misspellings_on_held_out_documents(spark):
    def text(i):
        words = prose(i, 80).split()
        if i % 3 == 0:
            words[i % 70] = ["grobnik", "zlurpish"][i % 2]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs.where(toxicity.held_out()), model).collect()
    assert sum((r["score"] >= toxicity.LEAST_SCORE) == (r["doc_id"] % 3 == 0) for r in found) >= 0.95 * len(found) > 100
    unseen = spark.createDataFrame([(1, prose(5000, 40) + " grobnikk."), (2, prose(5001, 40))], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(unseen, model).collect()}
    assert scores[1] >= toxicity.LEAST_SCORE > scores[2]
