"""Finding benchmark passages in documents, also when they are reworded.

Benchmark passages become TF-IDF vectors whose inverse document frequencies
come from all documents. A randomised singular value decomposition gives a
latent space. Short windows of every document are folded into it and compared
with the passages by cosine. Each hit is then checked on the words themselves:
how much of the passage appears in order, and whether its closing sentence, the
answer, is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.words import BLANK_OR_PUNCTUATION, document_chunks, text_bytes, word_hashes
from roadpulse.sources.tables import read_table

PASSAGES_AT_ONCE = 2_000
RANK = 256
STEP = 16
LEAST_COSINE = 0.4
LEAST_WEIGHT_SHARE = 0.3
LEAST_LENGTH_SHARE = 0.4
LEAST_IN_ORDER = 0.7
LEAST_WITH_ANSWER = 0.5
SHORTEST_ANSWER = 5
LEAKS_SCHEMA = "doc_id long, item_id long, cosine double, in_order double, answer_found boolean"


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return word_hashes(data, offsets, blank=BLANK_OR_PUNCTUATION)


class Vocabulary:
    """The distinct words of the passages, with a small table that turns most other words away."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.words >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words in ``words``, and their numbers."""
        at = np.flatnonzero(self.likely[words >> np.uint64(44)])
        number = np.searchsorted(self.words, words[at])
        known = number < len(self.words)
        known[known] = self.words[number[known]] == words[at[known]]
        return at[known], number[known]


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, size = shared.value, len(shared.value.words)
        counts, documents = np.zeros(size, np.int64), 0
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            documents += batch.num_rows
            for first, last in document_chunks(offsets):
                own = offsets[first : last + 1]
                words, rows = word_hashes(data[own[0] : own[-1]], own - own[0], blank=BLANK_OR_PUNCTUATION)
                at, number = vocabulary.find(words)
                row = np.searchsorted(rows, at, "right") - 1
                counts += np.bincount(np.unique(row * size + number) % size, minlength=size)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"word": pa.array([*filled, -1], pa.int64()), "n": pa.array([*counts[filled], documents], pa.int64())})

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = found["word"].to_numpy(), found["n"].to_numpy()
    counts = np.zeros(len(vocabulary.words), np.int64)
    counts[word[word >= 0]] = n[word >= 0]
    return counts, int(n[word < 0].sum())


def latent_space(spark: SparkSession, rows: list[tuple[np.ndarray, np.ndarray]], size: int, rank: int = RANK) -> np.ndarray:
    """Right singular vectors (word by dimension) of the sparse passages, by randomised subspace iteration.

    Each task multiplies its passages with the current subspace and sends back
    one matrix, bounded by the block of passages. With no more passages than
    ``rank`` the space loses nothing.
    """
    rank = min(rank, len(rows))
    basis, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(size, rank)))
    spread = spark.sparkContext.parallelize(rows, max(1, min(8, len(rows) // 250)))
    for _ in range(3):
        shared = spark.sparkContext.broadcast(basis.astype(np.float32))

        def multiply(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            out = np.zeros(shared.value.shape, np.float32)
            for words, weights in part:
                np.add.at(out, words, weights[:, None] * (weights @ shared.value[words]))
            yield out

        basis, _ = np.linalg.qr(spread.mapPartitions(multiply).treeReduce(np.add))
    return basis.astype(np.float32)


@dataclass
class PassageIndex:
    """All that a task needs to look for at most ``RANK`` passages, whose latent space loses nothing."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: Vocabulary
    weights: np.ndarray
    space: np.ndarray
    latent: np.ndarray
    least_weight: float
    reach: np.ndarray

    def search(self, words: np.ndarray, rows: np.ndarray, best: dict[tuple[int, int], tuple[float, float, bool]]) -> None:
        """Add the confirmed leaks in some documents' words to ``best``: by row and item, the best evidence."""
        at, number = self.vocabulary.find(words)
        telling = self.weights[number] > 0
        at, number = at[telling], number[telling]
        if not len(at):
            return
        row = np.searchsorted(rows, at, "right") - 1
        # Windows of two steps that overlap by one; no window leaves its document.
        steps = np.concatenate([[0], np.cumsum(np.diff(rows) // STEP + 2)])
        step = steps[row] + (at - rows[row]) // STEP
        windows = np.concatenate([step, step + 1])
        window, place = np.unique(windows, return_inverse=True)
        both = np.concatenate([number, number])
        # A window that covers a passage holds much of the weight of its words; most windows hold little of any.
        several = np.bincount(place, self.weights[both])[place] >= self.least_weight
        if not several.any():
            return
        window, place = np.unique(windows[several], return_inverse=True)
        both = both[several]
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(len(window)))
        for k in range(0, len(window), 4096):
            few = bounds[k : k + 4096]
            end = bounds[k + 4096] if k + 4096 < len(window) else len(order)
            used = both[order[few[0] : end]]
            folded = np.add.reduceat(self.weights[used][:, None] * self.space[used], few - few[0])
            along = folded @ self.latent.T
            cosine = along / np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-9)
            # Near in direction, and with a good part of the passage's own length.
            hits = np.argwhere((cosine >= LEAST_COSINE) & (along >= self.reach))
            self._confirm(hits, cosine, window[k : k + 4096], steps, rows, words, best)

    def _confirm(self, hits, cosine, window, steps, rows, words, best) -> None:
        for w, item in hits.tolist():
            row = int(np.searchsorted(steps, window[w], "right")) - 1
            passage = self.words[item]
            begin = rows[row] + (int(window[w] - steps[row]) - 1) * STEP
            region = words[max(rows[row], begin - len(passage)) : min(rows[row + 1], begin + 2 * STEP + len(passage))]
            in_order = words_in_order(passage, region) / len(passage)
            answered = in_order >= LEAST_WITH_ANSWER and holds(region, self.answers[item])
            if in_order >= LEAST_IN_ORDER or answered:
                found = (in_order, float(cosine[w, item]), answered)
                key = row, self.ids[item]
                best[key] = max(best.get(key, found), found)


def leaks(indexes: list[PassageIndex], column: pa.Array) -> Iterator[tuple[int, int, float, float, bool]]:
    """Row, item, best cosine, share of the passage found in order and answer check of every confirmed leak."""
    data, offsets = text_bytes(column)
    for first, last in document_chunks(offsets):
        own = offsets[first : last + 1]
        words, rows = word_hashes(data[own[0] : own[-1]], own - own[0], blank=BLANK_OR_PUNCTUATION)
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for index in indexes:
            index.search(words, rows, best)
        for (row, item), (in_order, near, answered) in best.items():
            yield first + row, item, near, in_order, answered


def words_in_order(passage: np.ndarray, region: np.ndarray) -> int:
    """Length of the longest common subsequence, all passage places at once as bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = open_ = (1 << len(passage)) - 1
    for word in region.tolist():
        if same := places.get(word):
            matched = open_ & same
            open_ = ((open_ + matched) | (open_ - matched)) & every
    return len(passage) - open_.bit_count()


def holds(region: np.ndarray, answer: np.ndarray) -> bool:
    """Whether the answer's words stand in the region one after another; a few words alone prove nothing."""
    if len(answer) < SHORTEST_ANSWER or len(answer) > len(region):
        return False
    starts = np.flatnonzero(region[: len(region) - len(answer) + 1] == answer[0])
    return any(np.array_equal(region[i : i + len(answer)], answer) for i in starts)


def answer_of(text: str) -> str:
    """The closing sentence or line of a benchmark passage."""
    parts = [part for part in re.split(r"[.!?]\s+|\n", text.strip()) if part.strip()]
    return parts[-1] if len(parts) > 1 else ""


def passage_indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[list[PassageIndex]]:
    """Indexes of the benchmark's passages, in blocks of a fixed number of items. Passages without words are left out."""
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    low = None
    while True:
        rest = items if low is None else items.where(F.col("item_id") > low)
        block = rest.groupBy("item_id").agg(F.collect_set("text").alias("texts")).orderBy("item_id").limit(PASSAGES_AT_ONCE).collect()
        if not block:
            return
        low = block[-1].item_id
        passages = [(row.item_id, text) for row in block for text in sorted(row.texts)]
        words, rows = _hashed_words(pa.array([text for _, text in passages]))
        filled = np.flatnonzero(np.diff(rows))
        if len(filled):
            yield _block_indexes(spark, docs, [passages[i] for i in filled], [words[rows[i] : rows[i + 1]] for i in filled])


def _block_indexes(spark: SparkSession, docs: DataFrame, passages: list[tuple[int, str]], words: list[np.ndarray]) -> list[PassageIndex]:
    """Indexes of at most ``RANK`` passages each, with word weights from the whole block."""
    vocabulary = Vocabulary(np.concatenate(words))
    frequency, documents = document_frequencies(docs, vocabulary)
    weights = np.log((documents + 2) / (frequency + 1))
    numbered = [np.unique(np.searchsorted(vocabulary.words, w)) for w in words]
    # Function words: common in the documents and in the passages. A leaked passage's own words are not.
    shared = np.bincount(np.concatenate(numbered), minlength=len(weights))
    weights[(frequency > documents / 10) & (shared > max(2, len(words) / 50))] = 0
    alone = [n for n in numbered if not weights[n].any()]
    for n in alone:
        weights[n] = 0.1
    weights = weights.astype(np.float32)
    out = []
    for k in range(0, len(passages), RANK):
        own = Vocabulary(np.concatenate(words[k : k + RANK]))
        own_weights = weights[np.searchsorted(vocabulary.words, own.words)]
        out.append(_passage_index(spark, passages[k : k + RANK], words[k : k + RANK], own, own_weights))
    return out


def _passage_index(
    spark: SparkSession, passages: list[tuple[int, str]], words: list[np.ndarray], vocabulary: Vocabulary, weights: np.ndarray
) -> PassageIndex:
    numbered = [np.unique(np.searchsorted(vocabulary.words, w), return_counts=True) for w in words]
    vectors = [(n, weights[n] * count.astype(np.float32)) for n, count in numbered]
    norms = np.array([np.linalg.norm(v) for _, v in vectors])
    reach = LEAST_LENGTH_SHARE * norms * np.minimum(1, 2 * STEP / np.array([len(w) for w in words]))
    vectors = [(n, v / max(norm, 1e-9)) for (n, v), norm in zip(vectors, norms, strict=True)]
    space = latent_space(spark, vectors, len(weights))
    latent = np.stack([v @ space[n] for n, v in vectors])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    inside = [weights[n] @ count * min(1.0, 2 * STEP / len(w)) for (n, count), w in zip(numbered, words, strict=True)]
    answers, rows = _hashed_words(pa.array([answer_of(text) for _, text in passages]))
    return PassageIndex(
        [item for item, _ in passages], words, [answers[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)],
        vocabulary, weights, space, latent, LEAST_WEIGHT_SHARE * min(inside), reach.astype(np.float32),
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it; none for documents without text."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], LEAKS_SCHEMA)
    for indexes in passage_indexes(docs, benchmark):
        shared = spark.sparkContext.broadcast(indexes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(batch["doc_id"][row].as_py(), *rest) for row, *rest in leaks(shared.value, batch["text"])]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
                names = ["doc_id", "item_id", "cosine", "in_order", "answer_found"]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

        found = found.unionByName(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, LEAKS_SCHEMA))
    return found


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark passage is found, with the input's columns; nothing is shuffled."""
    for indexes in passage_indexes(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[row for row, *_ in leaks(shared.value, batch["text"])]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark table, with the item and the evidence."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
