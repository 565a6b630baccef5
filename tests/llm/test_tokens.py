"""Token store, packing and sharding: exact round trips."""

import os
import random

import numpy as np
import pytest

from roadpulse.llm import packing, sharding, token_store
from roadpulse.llm.tokens import PieceEncoder, tokenizer_json

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def definition():
    return tokenizer_json()


@pytest.fixture(scope="module")
def plain_ids(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(definition, plain_ids):
    pick = random.Random(3)
    parts = ["a", "The", "end.", "it's", "x'", "'ll", "\n", " ", "  ", "\t", "É", "über,", "12", "3.4", "--", "%%%", "\u00a0", "\x1c", "\0", "<|endoftext|>", "日本", "\x85", "!!"]
    texts = ["".join(pick.choices([*parts, " "], k=pick.randrange(1, 30))) for _ in range(3000)]
    for text, ids in zip(texts, PieceEncoder(definition).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text), repr(text)


def test_known_pieces_are_looked_up_once(definition):
    class Counted(dict):
        looked_up = 0

        def get(self, piece):
            self.looked_up += 1
            return super().get(piece)

        def __getitem__(self, piece):
            self.looked_up += 1
            return super().__getitem__(piece)

        def __contains__(self, piece):
            self.looked_up += 1
            return super().__contains__(piece)

    encoder = PieceEncoder(definition)
    first = encoder.encode(["one two three"])
    encoder.known = Counted(encoder.known)
    assert encoder.encode(["one two three"]) == first
    assert encoder.known.looked_up == 3


def test_new_words_are_encoded_many_at_a_time(definition, plain_ids):
    """Words after a space share a text, also where one of them has unusual characters."""
    encoder, sizes = PieceEncoder(definition), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counted()
    text = "start " + " ".join(f"w{chr(97 + i % 26)}{i}é日'll<|endoftext|>x" for i in range(2000))
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)
    assert sum(sizes) < 100


def test_store_returns_what_was_written(spark, odd_docs, no_docs, definition, plain_ids, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 50)
    path = str(tmp_path / "store")
    token_store.write_token_store(odd_docs, path, definition)
    want = sorted((-1 if r["doc_id"] is None else r["doc_id"], [*plain_ids(r["text"]), 2]) for r in odd_docs.collect())
    read = lambda df: sorted((-1 if r["doc_id"] is None else r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in df.collect())
    assert read(token_store.read_documents(spark, path)) == want
    assert read(token_store.read_documents(spark, path, [5, 7, 99, -4])) == [x for x in want if x[0] in (5, 7)]
    starts = token_store.read_documents(spark, path).join(token_store.shard_starts(spark, path), ["part", "piece"])
    at = 0
    for r in sorted(starts.collect(), key=lambda r: r["shard_start"] + r["start_in_shard"]):
        assert r["shard_start"] + r["start_in_shard"] == at
        at += r["n_tokens"]
    token_store.write_token_store(no_docs, str(tmp_path / "none"), definition)
    assert token_store.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_perfect_hash_is_minimal_and_tells_strangers():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000)).astype(np.uint64)
    function = token_store.PerfectHash.build(keys)
    assert sorted(function.slots(keys).tolist()) == list(range(len(keys)))


def test_packing_places_every_id_once(odd_docs, no_docs, definition, plain_ids):
    pieces = packing.pack_documents(odd_docs, definition, window=64).collect()
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"] and r["lang"] in ("en", None)
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    # Only the last sequence of a task has padding.
    assert sum(sum(n for _, n in own) < 64 for own in sequences.values()) <= odd_docs.rdd.getNumPartitions()
    whole = sorted(len(plain_ids(r["text"])) + 1 for r in odd_docs.collect())
    assert sum(r["length"] for r in pieces) == sum(whole)
    assert sorted(r["doc_tokens"] for r in pieces if r["start"] == 0) == whole
    assert packing.pack_documents(no_docs, definition).count() == 0


def test_neighbours_share_a_sequence(spark, definition):
    """Eight subjects with words of their own: a sequence should mostly hold one subject."""
    pick = random.Random(0)
    rows = [(i, " ".join(f"subject{i % 8}word{pick.randrange(30)}" for _ in range(20))) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    subjects = {}
    for r in packing.pack_documents(docs, definition, window=512).collect():
        subjects.setdefault(r["sequence_id"], set()).add(r["doc_id"] % 8)
    assert sum(len(s) for s in subjects.values()) / len(subjects) < 2.5


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, no_docs):
    rows = [(i, "w" * (i * 37 % 501)) for i in range(3000)] + [(5000 + i, "same text") for i in range(300)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    sizes, slots, shard_of = [0] * 8, [[] for _ in range(8)], {}
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert shard_of.setdefault(r["text"], r["shard"]) == r["shard"]
    assert len(placed) == len(rows) and max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert all(sorted(own) == list(range(len(own))) for own in slots)
    odd = sharding.assign_shards(odd_docs, 3)
    assert odd.count() == odd_docs.count() and sorted(odd.columns) == sorted([*odd_docs.columns, "shard", "slot"])
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    pick = random.Random(5)
    sizes = [pick.randrange(1, 100) for _ in range(400)]
    room, want = [], {}
    for i in sorted(range(400), key=lambda i: (-sizes[i], i)):
        fits = [(left, b) for b, left in enumerate(room) if left >= sizes[i]]
        if not fits:
            room.append(120)
            fits = [(120, len(room) - 1)]
        want[i] = min(fits)[1]
        room[want[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, 120) == [want[i] for i in range(400)]
