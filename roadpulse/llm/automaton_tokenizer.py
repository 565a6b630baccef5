"""Encoding and decoding of texts with the merge automaton of a BPE tokenizer.

A tokenizer file states how text is normalised and cut into words; that part is
left to the ``tokenizers`` library. The words then become token ids by the table
look-ups of ``MergeAutomaton``, for all new words of a batch at once, and decoding
emits the labels of the arcs. The tables are compiled once per job and broadcast:
their size depends on the vocabulary, not on the texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType

from roadpulse.llm.merge_automaton import MergeAutomaton
from roadpulse.llm.words import document_chunks, text_bytes
from roadpulse.sources.tables import read_table

MOST_CACHED = 200_000

_TAIL = re.compile(r"(.*[A-Za-z\u00df-\u00f6\u00f8-\u00ff])([.,;:!?]+)\Z", re.DOTALL)
_encoders: list[WordEncoder] = []


class AutomatonTokenizer:
    """A tokenizer definition with its compiled merges.

    Supports BPE models over the 256 byte characters whose words never span
    white space, with or without an end-of-word suffix, and special tokens that
    match literally. Other definitions raise ValueError.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        odd = [t for t in spec["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges", "byte_fallback")
        if model["type"] != "BPE" or odd or spec["decoder"] or spec["post_processor"] or any(model.get(k) for k in options):
            raise ValueError("this tokenizer needs features that the merge automaton does not have")
        from tokenizers.pre_tokenizers import ByteLevel

        self.inner, self.final = np.full(0x200, -1), np.full(0x200, -1)
        for char in ByteLevel.alphabet():
            self.inner[ord(char)], self.final[ord(char)] = vocab[char], vocab[char + self.suffix]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.labels = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for label, token in chain(vocab.items(), self.special.items()):
            self.labels[token] = label
        self.automaton = MergeAutomaton.compile(len(self.labels), [(vocab[u], vocab[v], vocab[u + v]) for u, v in merges])
        self.splitting = json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}, "added_tokens": []})

    @classmethod
    def from_file(cls, path: str | None = None) -> AutomatonTokenizer:
        """Read a tokenizer file; by default the word-level one in TOKENIZER_DIR."""
        return cls(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8"))


class WordEncoder:
    """Encodes texts in one Python process, remembering the pieces between blanks that it has met."""

    def __init__(self, tokenizer: AutomatonTokenizer):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(tokenizer.splitting)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.split_words = rules.pre_tokenizer.pre_tokenize_str
        if [word for word, _ in self.split_words("ab,  c")] != ["ab", ",", "c"]:
            raise ValueError("this tokenizer does not part words at white space and punctuation")
        self.folds_case = self.normalize("ABZ") == "abz"
        self.special_ids = {text: np.array([token], "<i4").tobytes() for text, token in tokenizer.special.items()}
        self.tokenizer, self.known = tokenizer, {"": b""}
        self.special = re.compile("(" + "|".join(map(re.escape, tokenizer.special)) + ")") if tokenizer.special else None

    def _encode_words(self, pieces: list[str]) -> None:
        """Learn pieces without special tokens; white space in them only parts words."""
        letters = [piece for piece in pieces if piece.isascii() and piece.isalpha()] if self.folds_case else []
        rest = list(set(pieces).difference(letters))
        words, piece_of = [piece.lower() for piece in letters], [np.arange(len(letters))]
        joined = " ".join(rest)
        if len(joined.split()) == len(rest):
            # One call for all of them: a blank stays a blank and no word crosses it.
            line = self.normalize(joined)
            blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
            found = self.split_words(line)
            words += [word for word, _ in found]
            piece_of.append(len(letters) + np.searchsorted(blanks, [start for _, (start, _) in found]))
        else:
            for i, piece in enumerate(rest, len(letters)):
                found = self.split_words(self.normalize(piece))
                words += [word for word, _ in found]
                piece_of.append(np.full(len(found), i))
        offsets = np.cumsum(np.fromiter(chain([0], map(len, words)), np.int64, len(words) + 1))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.tokenizer.inner[chars]
        symbols[offsets[1:] - 1] = self.tokenizer.final[chars[offsets[1:] - 1]]
        ids, at = self.tokenizer.automaton.encode(symbols, offsets)
        first = at[np.searchsorted(np.concatenate(piece_of), np.arange(len(pieces) + 1))]
        data = ids.astype("<i4").tobytes()
        for piece, start, end in zip(chain(letters, rest), first[:-1].tolist(), first[1:].tolist(), strict=True):
            self.known[piece] = data[4 * start : 4 * end]

    def learn(self, pieces: set[str]) -> None:
        specials, joined = self.special_ids, " ".join(pieces)
        cut = {}
        if any(special in joined for special in specials):
            cut = {piece: self.special.split(piece) for piece in pieces if self.special.search(piece)}
        # Punctuation after a letter is a word of its own, so "end," is "end" and ",".
        cut |= {piece: found.groups() for piece in pieces.difference(cut) if (found := _TAIL.match(piece))}
        parts = {part for found in cut.values() for part in found if part not in specials and part not in self.known}
        if new := list(pieces.difference(cut) | parts):
            self._encode_words(new)
        known = self.known
        for piece, found in cut.items():
            known[piece] = b"".join([specials.get(part) or known[part] for part in found])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; none for a null or empty one."""
        if len(self.known) > MOST_CACHED:
            self.known = {"": b""}
        cut = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new:
            self.learn(new)
        known = self.known
        found = [b"".join([known[piece] for piece in pieces]) for pieces in cut]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encoder(tokenizer: AutomatonTokenizer) -> WordEncoder:
    """This process's encoder for a broadcast tokenizer, with what it has already learnt."""
    if not _encoders or _encoders[0].tokenizer is not tokenizer:
        _encoders[:] = [WordEncoder(tokenizer)]
    return _encoders[0]


def _with_column(df: DataFrame, source: str, name: str, kind: DataType, offsets: Callable, convert: Callable) -> DataFrame:
    """Add a column made from chunks of ``source`` of limited size, replacing one of that name."""
    kept = [c for c in df.columns if c != name]
    schema = df.select(*kept).schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in document_chunks(offsets(batch[source])):
                part = batch.slice(first, last - first)
                yield part.select(kept).append_column(name, convert(part[source]))

    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer: AutomatonTokenizer) -> DataFrame:
    """Add ``token_ids``, the ids of each whole ``text``; a null or empty text has an empty list.

    Rows are neither dropped nor merged, and null or repeated ids do not matter.
    A column already named ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return _with_column(
        docs,
        "text",
        "token_ids",
        ArrayType(IntegerType()),
        lambda column: text_bytes(column)[1],
        lambda column: encoder(shared.value).encode(column.to_pylist()),
    )


def decode_ids(rows: DataFrame, tokenizer: AutomatonTokenizer) -> DataFrame:
    """Add ``decoded``, the labels of each row's ``token_ids`` joined by blanks; empty for a null or empty list.

    A column already named ``decoded`` is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer.labels)

    def decode(column: pa.Array) -> pa.Array:
        emitted = pa.array(shared.value).take(column.flatten())
        ends = np.cumsum(np.concatenate([[0], pc.list_value_length(column).fill_null(0).to_numpy()]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), emitted), " ")

    return _with_column(
        rows,
        "token_ids",
        "decoded",
        StringType(),
        lambda column: np.cumsum(np.concatenate([[0], pc.list_value_length(column).fill_null(0).to_numpy()])),
        decode,
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with SHA-256 digests of its ids and of the text decoded from them."""
    tokenizer = AutomatonTokenizer.from_file()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
