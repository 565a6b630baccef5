"""Packing documents into training sequences so that related texts share a sequence.

Documents are read in runs of bounded size. Each run gets a BM25 inverted index
of its words. A document starts a sequence, the index returns its nearest unused
neighbours, and these fill the window in turn. What does not fit of the last one
starts the next sequence, so only the last sequence of a task has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tokens import encoder, tokenizer_json
from roadpulse.llm.words import document_chunks, text_bytes, word_hashes
from roadpulse.sources.tables import read_table

WINDOW = 2048
END_ID = 1
RUN_BYTES = 4 << 20


class WordIndex:
    """BM25 inverted index of one run of documents."""

    def __init__(self, texts: pa.Array, k1: float = 1.2, b: float = 0.75):
        data, offsets = text_bytes(texts)
        self.rows = len(offsets) - 1
        words, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, last in document_chunks(offsets):
            own = offsets[first : last + 1]
            found, rows = word_hashes(data[own[0] : own[-1]], own - own[0])
            words.append(found)
            lengths.append(np.diff(rows))
        words, lengths = np.concatenate(words), np.concatenate(lengths)
        # Hashing finds repeated words faster than sorting all of them; most distinct words occur once and are left out here.
        coded = pa.array(words).dictionary_encode()
        term, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        repeated = np.flatnonzero(np.bincount(term, minlength=len(distinct)) > 1)
        place = np.full(len(distinct), -1)
        place[repeated[np.argsort(distinct[repeated])]] = np.arange(len(repeated))
        term = place[term]
        kept = term >= 0
        pair = term[kept] * self.rows + np.repeat(np.arange(self.rows), lengths)[kept]
        pair, count = np.unique(pair, return_counts=True)
        term, doc = pair // self.rows, pair % self.rows
        frequency = np.bincount(term)
        # A word of one document finds no neighbour; one of most documents has no positive weight.
        useful = (frequency[term] > 1) & (2 * frequency[term] < self.rows + 1)
        term, doc, count = term[useful], doc[useful], count[useful]
        weight = np.log((self.rows - frequency[term] + 0.5) / (frequency[term] + 0.5))
        self.doc = doc
        self.score = weight * count * (k1 + 1) / (count + k1 * (1 - b + b * lengths[doc] / max(lengths.mean(), 1)))
        listed = np.bincount(term)
        ends = np.cumsum(listed)
        self.first, self.last = (ends - listed)[term], ends[term]
        self.by_doc = np.argsort(doc.astype(np.min_scalar_type(self.rows)), kind="stable")
        self.doc_bounds = np.searchsorted(doc[self.by_doc], np.arange(self.rows + 1))

    def scores(self, row: int) -> np.ndarray:
        """Score of every document of the run for the words of one."""
        own = self.by_doc[self.doc_bounds[row] : self.doc_bounds[row + 1]]
        if not len(own):
            return np.zeros(self.rows)
        lengths = self.last[own] - self.first[own]
        ends = np.cumsum(lengths)
        found = np.repeat(self.first[own] - ends + lengths, lengths) + np.arange(ends[-1])
        return np.bincount(self.doc[found], self.score[found], self.rows)


class Packer:
    """Fills one sequence after another; a sequence may go on from one run of documents to the next."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.offset, self.window = first_sequence, 0, window

    def place(self, row: int, ids: bytes, out: list[tuple]) -> bool:
        """Put a document's ids at the current place, cut at window ends; true if it ended a window."""
        total, start, closed = len(ids) // 4, 0, False
        while start < total:
            length = min(self.window - self.offset, total - start)
            out.append((row, start, length, total, self.sequence, self.offset, ids[4 * start : 4 * (start + length)]))
            start, self.offset = start + length, self.offset + length
            if self.offset == self.window:
                self.sequence, self.offset, closed = self.sequence + 1, 0, True
        return closed

    def pack(self, texts: pa.Array, ids: list[bytes]) -> list[tuple]:
        index, unused, out, following = WordIndex(texts), np.ones(len(ids), bool), [], 0
        order, at = [], 0
        for _ in range(len(ids)):
            while at < len(order) and not unused[order[at]]:
                at += 1
            if at == len(order):
                # No neighbour left: the next document in reading order is a seed.
                while not unused[following]:
                    following += 1
                row = following
            else:
                row = int(order[at])
            unused[row] = False
            closed = self.place(row, ids[row], out)
            if closed or at == len(order):
                found = index.scores(row) * unused
                near = np.flatnonzero(found > 0)
                if len(near) > 64:
                    near = near[np.argpartition(-found[near], 64)[:64]]
                order, at = near[np.argsort(-found[near], kind="stable")], 0
        return out


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` ids.

    Returns the columns of ``docs`` other than text, then ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (little-endian unsigned 32-bit). Every document ends
    with ``end_id``; a null or empty text consists of it alone. Nothing is
    shuffled: a task packs the rows it reads. Columns of the input named like an
    added one are replaced.
    """
    added = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kept = [c for c in docs.columns if c not in (*added, "text")]
    schema = docs.select(*kept).schema
    for name in added:
        schema = schema.add(name, "binary" if name == "ids" else "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 36, window)

        def packed(run: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(run).combine_chunks()
            texts = table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)
            pieces = packer.pack(texts, [ids + end for ids in encode(texts.to_pylist())])
            row, *columns = zip(*pieces, strict=True)
            own = table.select(kept).take(pa.array(row))
            for name, values in zip(added, columns, strict=True):
                own = own.append_column(name, pa.array(values, pa.binary() if name == "ids" else pa.int64()))
            yield from own.to_batches(max_chunksize=4096)

        run, size = [], 0
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            first = 0
            while first < batch.num_rows:
                last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES - size, "right"))
                last = min(max(last, first + 1), batch.num_rows)
                run.append(batch.slice(first, last - first))
                size += int(offsets[last] - offsets[first])
                first = last
                if size >= RUN_BYTES:
                    yield from packed(run)
                    run, size = [], 0
        if run:
            yield from packed(run)

    return docs.select(*kept, "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 ids."""
    pieces = pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
