"""Token ids of many texts with a public tokenizer, word by word from a cache.

A byte-level tokenizer cuts a text into words before it merges bytes. A single
space always starts a new word, and a single line break is a word of its own.
Texts are therefore cut there,
each distinct piece is encoded once by the ``tokenizers`` library, and a text's
ids are its pieces' ids in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_CACHED = 1_000_000
WORDS_AT_ONCE = 64

_ODD_SPACE = re.compile(r"\s(?=\s|\Z)")
_WORD_START = re.compile(r"(?= \S)|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
_MARKS = ".,!?%$#*&"
_encoders: dict[str, "PieceEncoder"] = {}


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's text, to be sent to the tasks; by default the 50k byte-level one in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def _letters_end(piece: str) -> int:
    """Where the punctuation at the end starts if a letter stands before it, else 0."""
    stem = piece.rstrip(_MARKS)
    return len(stem) if stem and stem[-1].isalnum() and not stem[-1].isdecimal() else 0


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        # A byte-level token has one character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum([len(found) for found in ids], dtype=np.int64)

    def _remember(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, (4 * ends).tolist(), strict=True):
            self.known[piece] = data[start:end]
            start = end

    def _learn(self, pieces: list[str]) -> None:
        # Words that start with a space get the same ids in one text, which costs less than a text for each.
        words = [piece for piece in pieces if piece[0] == " " and not piece[-1].isspace()]
        ids, _ = self._ids(["".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        id_ends = np.cumsum(self.id_bytes[ids])
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())).to_numpy())
        ends = np.searchsorted(id_ends, word_ends, "right")
        if np.array_equal(np.append(0, id_ends)[ends], word_ends):
            self._remember(words, ids, ends)
            pieces = [piece for piece in pieces if piece[0] != " " or piece[-1].isspace()]
        self._remember(pieces, *self._ids(pieces))

    def learn(self, new: Iterable[str]) -> None:
        """Remember the ids of pieces that are not known yet."""
        known, tails, rest = self.known, [], {}
        for piece in new:
            # Punctuation after a letter is a word of its own, so "end," is "end" and ",".
            if piece[-1] in _MARKS and (at := _letters_end(piece)):
                tails.append((piece, piece[:at], piece[at:]))
            else:
                rest[piece] = None
        for _, *parts in tails:
            for part in parts:
                if part not in known:
                    rest[part] = None
        if rest:
            self._learn(list(rest))
        for piece, word, marks in tails:
            known[piece] = known[word] + known[marks]

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, looked up once if it is known."""
        found = list(map(self.known.get, pieces))
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self.learn([pieces[i] for i in new])
            for i in new:
                found[i] = self.known[pieces[i]]
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; none for a null or empty one."""
        if len(self.known) > MOST_CACHED:
            self.known = {"": b""}
        out, plain = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if text and ("\0" in text or _ODD_SPACE.search(text)):
                out[i] = b"".join(self.piece_ids(_WORD_START.split(text)))
            elif text:
                plain.append(i)
        if plain:
            # Cutting, finding distinct pieces and joining their ids is left to Arrow.
            marked = pa.array([texts[i] for i in plain], pa.large_string())
            marked = pc.replace_substring(pc.replace_substring(marked, " ", "\0 "), "\n", "\0\n\0")
            cut = pc.split_pattern(marked, "\0")
            pieces = cut.flatten().dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = pa.array(self.piece_ids(distinct), pa.binary()).take(pieces.indices)
            for i, joined in zip(plain, pc.binary_join(pa.ListArray.from_arrays(cut.offsets, ids), b"").to_pylist(), strict=True):
                out[i] = joined
        return out


def encoder(definition: str) -> PieceEncoder:
    """This process's encoder of a tokenizer, with what it has already cached."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = PieceEncoder(definition)
    return _encoders[definition]
