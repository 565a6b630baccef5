import os
import random

import numpy as np
import pytest

from roadpulse.llm.automaton_tokenizer import AutomatonTokenizer, WordEncoder, decode_ids, encode_texts
from roadpulse.llm.merge_automaton import MergeAutomaton


def merged(word, merges):
    """The first merge of the list that applies, leftmost first, until none does."""
    rank = {(u, v): (k, uv) for k, (u, v, uv) in enumerate(merges)}
    word = list(word)
    while found := [(rank[pair][0], i) for i, pair in enumerate(zip(word, word[1:])) if pair in rank]:
        i = min(found)[1]
        word[i : i + 2] = [rank[tuple(word[i : i + 2])][1]]
    return word


@pytest.mark.parametrize("seed", range(40))
def test_automaton_equals_merging_step_by_step(seed):
    pick, merges = random.Random(seed), []
    symbols = pick.randint(1, 3)
    spelled = {i: (i,) for i in range(symbols)}
    for _ in range(12):
        u, v = pick.randrange(len(spelled)), pick.randrange(len(spelled))
        if len(spelled[u] + spelled[v]) < 10 and spelled[u] + spelled[v] not in spelled.values():
            merges.append((u, v, len(spelled)))
            spelled[len(spelled)] = spelled[u] + spelled[v]
    automaton = MergeAutomaton.compile(len(spelled), merges)
    words = [[pick.randrange(symbols) for _ in range(pick.randint(0, 14))] for _ in range(60)]
    ids, at = automaton.encode(np.array(sum(words, []), np.int64), np.cumsum([0, *map(len, words)]))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [merged(word, merges) for word in words]


def test_a_token_made_twice_is_refused():
    with pytest.raises(ValueError):
        MergeAutomaton.compile(3, [(0, 1, 2), (1, 0, 2)])


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_ids_and_decoded_text_equal_the_library(spark, odd_docs, no_docs, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    tokenizer = AutomatonTokenizer.from_file(f"{folder}/word_bpe_49k.json")
    more = ["a<|endoftext|>b'll we'LL <|startoftext|>", " x y\x1cz\x85q é ́a", "!" * 999 + "a1" * 500, "ﬁ ½² 👍🏽 İst ΑΣ", "end,, é. ß?"]
    docs = odd_docs.select("doc_id", "text", "lang", "token").unionByName(
        spark.createDataFrame([(100 + i, text, None, None) for i, text in enumerate(more)], "doc_id long, text string, lang string, token string")
    )
    found = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert found.columns == ["doc_id", "text", "lang", "token", "token_ids", "decoded"]
    rows = found.collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(no_docs, tokenizer).collect() == []


def test_tokenizers_with_other_features_are_refused(folder):
    with pytest.raises(ValueError):
        AutomatonTokenizer.from_file(f"{folder}/byte_bpe_50k.json")


def test_encoding_starts_anew_when_the_cache_is_full(folder, monkeypatch):
    monkeypatch.setattr("roadpulse.llm.automaton_tokenizer.MOST_CACHED", 2)
    encoder = WordEncoder(AutomatonTokenizer.from_file(f"{folder}/word_bpe_49k.json"))
    first = encoder.encode(["one two three"]).to_pylist()
    encoder.encode(["four five six"])
    assert encoder.encode(["one two three"]).to_pylist() == first
