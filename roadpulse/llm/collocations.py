"""Collocations: phrases of two or three words that occur together more than chance allows.

A text's suffixes, one pointer for each word, are sorted by a multikey quicksort:
by their first word, then every part with equal first words by the second, then
by the third. The sizes of the equal parts are the phrase counts. Tasks first sort
the suffixes of the text they read, so a phrase leaves a task once however often
it occurs there. The parts are then routed by their two leading words, which puts
all occurrences of a phrase in one place, and the sort goes on there with weighted
pointers. It gives up a part as soon as it holds too few suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import written
from roadpulse.llm.words import document_chunks, mix, text_bytes, word_hashes, word_spans
from roadpulse.sources.tables import read_table

LONGEST = 3
LEAST = 10
BEST = 2000
NO_LANGUAGE = "und"
CHUNK_BYTES = 1 << 22
MERGE_BYTES = 1 << 26

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True

_SORTED = "bucket long, lang string, words binary, counts binary, spelling binary"
_COUNTED = "lang string, size int, w1 long, w2 long, w3 long, count long, word string"


def suffix_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of the next three words at every word, 0 where the piece has ended, with the words' bounds in ``data``."""
    starts, ends, _ = word_spans(data, offsets, _APART)
    hashes, rows = word_hashes(data, offsets, blank=_APART)
    words = np.zeros((LONGEST, len(hashes)), np.uint64)
    words[0] = np.where(hashes == 0, 1, hashes)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    piece = breaks[starts] + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    for depth in range(1, LONGEST):
        words[depth, :-1] = np.where(piece[1:] == piece[:-1], words[depth - 1, 1:], 0)
    return words, starts, ends


def equal_parts(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multikey quicksort of suffixes given by their leading words.

    Yields for one word, two words and so on: a suffix of each part that is equal
    so far, and the weight of the part. Parts lighter than ``least`` go no deeper,
    and neither do suffixes that have ended.
    """
    pointers, part = np.arange(words.shape[1]), np.zeros(words.shape[1], np.int64)
    for word in words:
        order = np.lexsort((word[pointers], part))
        pointers, part = pointers[order], part[order]
        here = word[pointers]
        first = np.ones(len(here), bool)
        first[1:] = (here[1:] != here[:-1]) | (part[1:] != part[:-1])
        part = np.cumsum(first) - 1
        total = np.add.reduceat(weights[pointers], np.flatnonzero(first)) if len(here) else weights[:0]
        heavy = (total >= least) & (here[first] != 0)
        yield pointers[first][heavy], total[heavy]
        pointers, part = pointers[heavy[part]], part[heavy[part]]


def _distinct(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes in order, each with its weight."""
    order = np.lexsort(words[::-1])
    first = np.ones(len(order), bool)
    first[1:] = (words[:, order[1:]] != words[:, order[:-1]]).any(axis=0)
    at = np.flatnonzero(first)
    return words[:, order[at]], np.add.reduceat(weights[order], at) if len(at) else weights


def _spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words in lower case, parted by blanks."""
    lengths = ends - starts + 1
    at = np.cumsum(lengths) - lengths
    taken = np.append(data, 0x20)[np.minimum(np.repeat(starts - at, lengths) + np.arange(lengths.sum()), len(data))]
    taken = np.where((taken >= 65) & (taken <= 90), taken + 32, taken)
    taken[at + lengths - 1] = 0x20
    return taken.astype(np.uint8).tobytes()


def _route(words: np.ndarray, depth: int, buckets: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """Order by bucket, which the leading words choose, and the range of each bucket in it."""
    key = mix(words[0] + np.uint64(depth))
    if depth > 1:
        key = mix(key ^ words[1])
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    return order, zip(used.tolist(), map(slice, first, [*first[1:], len(order)]), strict=True)


def _sort_locally(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different suffixes and words of each chunk of text, by language and bucket."""

    def chunks() -> Iterator[tuple[str, pa.Array]]:
        held, size = {}, 0
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for first, last in document_chunks(offsets, CHUNK_BYTES):
                part = batch.slice(first, last - first)
                for lang in part["lang"].unique():
                    held.setdefault(lang.as_py(), []).append(part["text"].filter(pa.compute.equal(part["lang"], lang)))
                size += int(offsets[last] - offsets[first])
                if size >= CHUNK_BYTES:
                    yield from held.items()
                    held, size = {}, 0
        yield from held.items()

    for lang, texts in chunks():
        data, offsets = text_bytes(pa.concat_arrays([t.cast(pa.large_string()) for t in texts]))
        suffixes, starts, ends = suffix_words(data, offsets)
        ones, rows = np.ones(suffixes.shape[1], np.int64), []
        pointers, counts = next(equal_parts(suffixes, ones, 1))
        order, ranges = _route(suffixes[:, pointers], 1, buckets)
        for bucket, found in ranges:
            at = pointers[order[found]]
            rows.append((bucket, lang, suffixes[0, at].tobytes(), counts[order[found]].tobytes(), _spellings(data, starts[at], ends[at])))
        more = suffixes[1] != 0
        words, counts = _distinct(suffixes[:, more], ones[more])
        order, ranges = _route(words, 2, buckets)
        for bucket, found in ranges:
            rows.append((bucket, lang, words[:, order[found]].tobytes(), counts[order[found]].tobytes(), None))
        yield from _batches(rows, _SORTED)


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    for i in range(0, len(rows), 4096):
        columns = zip(*rows[i : i + 4096], strict=True)
        yield pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def _sort_globally(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent phrases of each bucket; the rows come sorted by bucket and language."""

    def finished(lang: str, phrases: list, words: dict) -> Iterator[pa.RecordBatch]:
        rows = [(lang, 0, None, None, None, sum(words.values()), None)] if words else []
        if words:
            common = [word for word, count in words.items() if count >= least]
            data = b" ".join(common)
            hashes, _ = word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]), blank=_APART)
            for word, h in zip(common, np.where(hashes == 0, 1, hashes).view(np.int64).tolist(), strict=True):
                rows.append((lang, 1, h, None, None, words[word], word.decode("utf-8")))
        if phrases:
            suffixes, counts = (np.concatenate(part, axis=-1) for part in zip(*phrases, strict=True))
            for size, (pointers, total) in enumerate(equal_parts(suffixes, counts, least), 1):
                if size > 1:
                    found = suffixes[:, pointers].view(np.int64)
                    found[size:] = 0
                    rows += [(lang, size, *key, count, None) for *key, count in zip(*found.tolist(), total.tolist(), strict=True)]
        yield from _batches(rows, _COUNTED)

    now, phrases, words, held, limit = None, [], {}, 0, MERGE_BYTES
    for batch in batches:
        for bucket, lang, keys, counts, spelling in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (bucket, lang) != now:
                if now:
                    yield from finished(now[1], phrases, words)
                now, phrases, words, held, limit = (bucket, lang), [], {}, 0, MERGE_BYTES
            counts = np.frombuffer(counts, np.int64)
            if spelling is not None:
                for word, count in zip(spelling.split(b" "), counts.tolist(), strict=False):
                    words[word] = words.get(word, 0) + count
                continue
            phrases.append((np.frombuffer(keys, np.uint64).reshape(LONGEST, -1), counts))
            held += len(keys)
            if held > limit:
                # Equal suffixes from many tasks become one, so memory follows the different phrases only.
                phrases = [_distinct(*(np.concatenate(part, axis=-1) for part in zip(*phrases, strict=True)))]
                held = phrases[0][0].nbytes
                limit = max(MERGE_BYTES, 2 * held)
    if now:
        yield from finished(now[1], phrases, words)


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Frequent phrases of one to three words by language, from the whole ``text`` of all rows.

    Columns: ``lang`` (null becomes ``und``), ``size`` (words in the phrase),
    ``w1`` to ``w3`` (hashes of its words), ``count`` and, for single words,
    ``word``. Rows of size 0 hold parts of the number of all words. Null and
    empty texts have no words; repeated rows count each time.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    routed = texts.mapInArrow(lambda batches: _sort_locally(buckets, batches), _SORTED).repartition("bucket")
    ordered = routed.sortWithinPartitions("bucket", "lang")
    return ordered.mapInArrow(lambda batches: _sort_globally(least, batches), _COUNTED)


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how much more often their parts meet than chance allows.

    A phrase of two or three words with count ``a`` is cut where it is weakest,
    into parts with counts ``l`` and ``r``; its score is a million times
    a * a / (l * r), rounded down. Phrases that mostly occur inside a longer one
    are left out. Ties go to the more frequent phrase, then by spelling. ``n`` is
    the number of words in the language. Other columns of ``docs`` are ignored.
    """
    counted = written(phrase_counts(docs, least), "phrases")
    exact = counted.where("size > 0").withColumn("count", F.col("count").cast("decimal(38,0)"))
    words = exact.where("size = 1").select("lang", "w1", "count", "word")
    pairs, triples = exact.where("size = 2").drop("size", "w3", "word"), exact.where("size = 3").drop("size", "word")

    def word(k: int) -> DataFrame:
        return words.select("lang", F.col("w1").alias(f"w{k}"), F.col("count").alias(f"f{k}"), F.col("word").alias(f"word{k}"))

    def score(left: str, right: str) -> str:
        return f"a * a * 1000000 div ({left} * {right})"

    outer = triples.select("lang", "w1", "w2", "count").unionByName(triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "count"))
    outer = outer.groupBy("lang", "w1", "w2").agg(F.max("count").alias("longer"))
    two = (
        pairs.withColumnRenamed("count", "a")
        .join(outer, ["lang", "w1", "w2"], "left")
        .where("longer is null or 100 * longer < 50 * a")
        .join(word(1), ["lang", "w1"])
        .join(word(2), ["lang", "w2"])
        .selectExpr("lang", "concat_ws(' ', word1, word2) phrase", "a", "f1 l", "f2 r", f"{score('f1', 'f2')} score")
    )
    head = pairs.withColumnRenamed("count", "f12")
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("count").alias("f23"))
    three = (
        triples.withColumnRenamed("count", "a")
        .join(head, ["lang", "w1", "w2"])
        .join(tail, ["lang", "w2", "w3"])
        .join(word(1), ["lang", "w1"])
        .join(word(2).drop("f2"), ["lang", "w2"])
        .join(word(3), ["lang", "w3"])
        .withColumns({"after_one": F.expr(score("f1", "f23")), "after_two": F.expr(score("f12", "f3"))})
        .selectExpr(
            "lang",
            "concat_ws(' ', word1, word2, word3) phrase",
            "a",
            "if(after_one <= after_two, f1, f12) l",
            "if(after_one <= after_two, f23, f3) r",
            "least(after_one, after_two) score",
        )
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so its best are chosen in parts first.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ahead = two.unionByName(three).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = counted.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    longs = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *longs)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
