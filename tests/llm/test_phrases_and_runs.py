import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from roadpulse.llm import collocations as phrases
from roadpulse.llm.periodic_runs import collapse_runs, run_digests

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs_of(words):
    """Longest stretches of each period, by comparing all words; the smallest period wins."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating_docs(spark, odd_docs):
    """Made-up texts in which short and long word sequences repeat, next to the odd ones."""
    rows = []
    for i in range(300):
        pick, words = random.Random(i), []
        for _ in range(pick.randint(1, 5)):
            unit = [pick.choice("abcdé") for _ in range(pick.randint(1, 12))]
            words += (unit * pick.randint(1, 9))[: pick.randint(1, 90)]
        rows.append((1000 + i, pick.choice([" ", "\n", " \t "]).join(words)))
    rows += [(2000, "x " * 5000), (2001, "X x X x X x X x"), (2002, " ".join(f"w{k % 700}" for k in range(5600)))]
    return spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))


def test_runs_and_collapsed_text_equal_brute_force(repeating_docs, no_docs):
    rows = collapse_runs(repeating_docs).collect()
    assert len(rows) == repeating_docs.count()
    some = 0
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        want = runs_of(words) if len(words) < 6000 else []
        assert [tuple(run) for run in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        some += bool(want)
    assert some > 200
    assert collapse_runs(no_docs).collect() == []


def test_digests_name_the_most_repeated_run(repeating_docs):
    texts = {row.doc_id: row.text for row in repeating_docs.where("doc_id >= 1000").collect()}
    for row in run_digests(repeating_docs.where("doc_id >= 1000")).collect():
        found = runs_of(texts[row.doc_id].split())
        assert row.n_runs == len(found)
        best = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in found).encode()).hexdigest()


def test_columns_named_like_the_result_are_replaced(odd_docs):
    found = collapse_runs(odd_docs.withColumnRenamed("token", "runs"))
    assert found.columns == ["doc_id", "text", "lang", "size", "score", "kept", "runs", "collapsed"]


def strongest(rows, least, best):
    counts, total, out = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in chosen.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * chosen[q]}
        ranked = []
        for p, a in chosen.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.add((lang, i, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("least, best", [(10, 2000), (2, 7)])
def test_collocations_equal_counting_every_phrase(spark, odd_docs, least, best):
    rows = []
    for i in range(400):
        pick = random.Random(i)
        words = [pick.choice(["new York", "the", "Of", "a b c", "é", "salt and pepper", f"w{pick.randrange(60)}"]) for _ in range(60)]
        rows.append(("".join(w + pick.choice([" ", " ", " ", "  \t", ", ", ".\n"]) for w in words), pick.choice(["en", "en", "fr", "", None])))
    docs = spark.createDataFrame(rows, "text string, lang string").unionByName(odd_docs.select("text", "lang")).repartition(5)
    found = phrases.collocations(docs.withColumn("count", docs.lang).withColumn("w1", docs.lang), least, best)
    assert {tuple(row) for row in found.collect()} == strongest([tuple(r) for r in docs.collect()], least, best)


def test_small_chunks_and_merging_in_between_change_no_count(monkeypatch):
    pick = random.Random(1)
    texts = [" ".join(pick.choice("abcdefgh") for _ in range(50)) for _ in range(200)]
    batch = pa.record_batch({"text": texts, "lang": ["en", "fr"] * 100})

    def counts():
        sent = pa.Table.from_batches(phrases._sort_locally(3, iter([batch]))).sort_by([("bucket", "ascending"), ("lang", "ascending")])
        rows = pa.Table.from_batches(phrases._sort_globally(5, iter(sent.to_batches()))).drop(["word"]).to_pylist()
        return sent.num_rows, sorted(tuple(row.values()) for row in rows if row["size"])

    few, whole = counts()
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 500)
    monkeypatch.setattr(phrases, "MERGE_BYTES", 2000)
    many, parts = counts()
    assert many > 10 * few
    assert parts == whole


def test_collocations_of_an_empty_table(no_docs):
    assert phrases.collocations(no_docs).collect() == []
