"""Token ids of documents in binary shards with constant-time access by document key.

The store is a Parquet table with one row per shard. A shard holds the ids of a
run of documents in ascending key order as one binary payload, and its own
index: a minimal perfect hash function maps each key to a slot, and the slot
holds a fingerprint of the key and the place of its documents. A fingerprint
that differs tells a key that the shard does not hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tokens import encoder, tokenizer_json
from roadpulse.llm.words import document_chunks, mix, text_bytes
from roadpulse.session import work_dir
from roadpulse.sources.tables import read_table

SHARD_TOKENS = 4_000_000
END_ID = 2
TEXT_BYTES_AT_ONCE = 4 << 20
ROWS_AT_ONCE = 2048

STORE_SCHEMA = (
    "part int, piece int, first_key bigint, last_key bigint, n_tokens bigint, id_bytes int, payload binary, "
    "keys array<bigint>, bounds binary, level_sizes array<int>, level_bits binary, fingerprints binary, slots binary"
)
DOCUMENT_SCHEMA = "part int, piece int, doc_id bigint, start_in_shard bigint, n_tokens bigint, ids binary"


class PerfectHash:
    """Maps n distinct keys to 0..n-1: a key takes the first level's bit that no other remaining key hashes to."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.ranks = np.cumsum(bits, dtype=np.int64) - bits

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            place = cls.places(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int32), np.concatenate(bits) if bits else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not built in gets any slot, or -1."""
        out, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = base + self.places(keys[open_], level, int(size))
            hit = self.bits[place]
            out[open_[hit]] = self.ranks[place[hit]]
            open_, base = open_[~hit], base + int(size)
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(mix(keys) + np.uint64(1)) >> np.uint64(32)).astype("<u4")


def _shard(part: int, piece: int, keys: list[int | None], ids: list[bytes], id_bytes: int) -> dict:
    """One row of the store. Documents of one key stand next to each other; a slot holds the first one's number."""
    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("<i8")
    filled = np.array([i for i, key in enumerate(keys) if key is not None], np.int64)
    distinct, first = np.unique(np.array([keys[i] for i in filled], np.int64), return_index=True)
    hashed = distinct.view(np.uint64)
    function = PerfectHash.build(hashed)
    slot = function.slots(hashed)
    marks, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<i4")
    marks[slot], places[slot] = fingerprints(hashed), filled[first]
    payload = np.frombuffer(b"".join(ids), "<u4")
    return {
        "part": part,
        "piece": piece,
        "first_key": int(distinct[0]) if len(distinct) else None,
        "last_key": int(distinct[-1]) if len(distinct) else None,
        "n_tokens": int(bounds[-1]),
        "id_bytes": id_bytes,
        "payload": payload.astype(f"<u{id_bytes}").tobytes(),
        "keys": keys,
        "bounds": bounds.tobytes(),
        "level_sizes": function.sizes.tolist(),
        "level_bits": np.packbits(function.bits).tobytes(),
        "fingerprints": marks.tobytes(),
        "slots": places.tobytes(),
    }


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every document (null text: empty), append ``end_id`` and write shards in ascending doc_id order.

    Rows are range-partitioned by key and text, so one key with very many rows
    still spreads over several tasks. Null keys come first and are stored, but
    only a scan finds them. Ids take two bytes if the vocabulary allows it.
    """
    from tokenizers import Tokenizer

    id_bytes = 2 if max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    schema = pa.schema(
        [("part", pa.int32()), ("piece", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_tokens", pa.int64())]
        + [("id_bytes", pa.int32()), ("payload", pa.binary()), ("keys", pa.list_(pa.int64())), ("bounds", pa.binary())]
        + [("level_sizes", pa.list_(pa.int32())), ("level_bits", pa.binary()), ("fingerprints", pa.binary()), ("slots", pa.binary())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        part, piece, size = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        ids: list[bytes] = []
        for batch in batches:
            for first, last in document_chunks(text_bytes(batch["text"])[1], TEXT_BYTES_AT_ONCE):
                rows = batch.slice(first, last - first)
                for key, found in zip(rows["doc_id"].to_pylist(), encode_texts(rows["text"].to_pylist()), strict=True):
                    keys.append(key)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pylist([_shard(part, piece, keys, ids, id_bytes)], schema)
                        keys, ids, piece, size = [], [], piece + 1, 0
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, piece, keys, ids, id_bytes)], schema)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    ordered.select("doc_id", "text").mapInArrow(encode, STORE_SCHEMA).write.parquet(path)


def _documents(row: dict, wanted: np.ndarray | None) -> Iterator[tuple[int | None, int, bytes]]:
    """Key, start and ids of a shard's documents: those of the wanted keys, or all of them, each found by its key."""
    keys, bounds = row["keys"], np.frombuffer(row["bounds"], "<i8")
    payload = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
    sizes = np.array(row["level_sizes"], np.int32)
    function = PerfectHash(sizes, np.unpackbits(np.frombuffer(row["level_bits"], np.uint8), count=int(sizes.sum())).astype(bool))
    marks, places = np.frombuffer(row["fingerprints"], "<u4"), np.frombuffer(row["slots"], "<i4")

    def cut(i: int) -> tuple[int | None, int, bytes]:
        return keys[i], int(bounds[i]), payload[bounds[i] : bounds[i + 1]].astype("<u4").tobytes()

    if wanted is None:
        yield from (cut(i) for i, key in enumerate(keys) if key is None)
        wanted = np.unique(np.array([key for key in keys if key is not None], np.int64))
    slot = function.slots(wanted.view(np.uint64))
    held = slot >= 0
    held[held] = marks[slot[held]] == fingerprints(wanted.view(np.uint64)[held])
    for key, i in zip(wanted[held].tolist(), places[slot[held]].tolist(), strict=True):
        while i < len(keys) and keys[i] == key:
            yield cut(i)
            i += 1


def read_documents(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of a store with their ids, found through the shards' indexes.

    With ``keys``, only shards whose key range may hold one of them are read;
    keys that are not stored give no row.
    """
    shards = spark.read.schema(STORE_SCHEMA).parquet(path)
    wanted = None
    if keys is not None:
        wanted = np.unique(np.array(keys, np.int64))
        if not len(wanted):
            return spark.createDataFrame([], DOCUMENT_SCHEMA)
        shards = shards.where(F.col("first_key") <= int(wanted[-1])).where(F.col("last_key") >= int(wanted[0]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = list(_documents(row, wanted))
                for k in range(0, len(found), ROWS_AT_ONCE):
                    key, start, ids = zip(*found[k : k + ROWS_AT_ONCE], strict=True)
                    n = len(key)
                    yield pa.record_batch(
                        {
                            "part": pa.array([row["part"]] * n, pa.int32()),
                            "piece": pa.array([row["piece"]] * n, pa.int32()),
                            "doc_id": pa.array(key, pa.int64()),
                            "start_in_shard": pa.array(start, pa.int64()),
                            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                            "ids": pa.array(ids, pa.binary()),
                        }
                    )

    return shards.mapInArrow(read, DOCUMENT_SCHEMA)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids in all shards before each one; a small table, one row per shard."""
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.schema(STORE_SCHEMA).parquet(path).select("part", "piece", "n_tokens")
    return sizes.select("part", "piece", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new store and report each one as read back from it."""
    path = work_dir(spark, "token_store")
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer_json())
    found = read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return found.join(shard_starts(spark, path), ["part", "piece"]).select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )
