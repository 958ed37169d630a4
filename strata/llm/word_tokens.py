"""Token ids of texts from a vocabulary file, looked up word by word."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_arrays import blocks, utf8

# Words remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 700_000

# A word of Latin letters that no normalisation but lower-casing changes, and
# the ASCII punctuation behind it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")

# Per byte: line feeds as spaces, and the same with A-Z lower-cased.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[0x0A] = 0x20
_LOWERED = _SPACED.copy()
_LOWERED[ord("A") : ord("Z") + 1] += 32


class WordTokens:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Texts are cut at spaces and line feeds, and each distinct piece is encoded
    once.  Ordinary words go straight to the vocabulary's merge model; all
    other pieces go through the whole tokenizer.  The ids equal those of
    encoding the text in one piece without special tokens added.
    """

    def __init__(self, vocabulary: str | bytes):
        """``vocabulary``: the content of a tokenizer's JSON file."""
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary.decode() if isinstance(vocabulary, bytes) else vocabulary)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        # Byte-level vocabularies write a byte as itself where it prints in
        # Latin-1, and the others in order from code point 256.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printed]
        self._letters = {b: 256 + k for k, b in enumerate(others)}
        self._direct = all(self._part(w) == self._whole(w) for w in ("the", "über", "naïve", "!?"))

    def _whole(self, piece: str) -> bytes:
        return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece) if self._direct else None
        if plain is None:
            return self._whole(piece)
        return b"".join(self._part(part.lower()) for part in plain.groups() if part)

    def _cut(self, texts: pa.Array) -> pa.Array:
        """The texts with single spaces where pieces may be cut without changing their ids.

        That is at line feeds, and between a Latin letter and a full stop or
        comma.  Capitals are lower-cased unless special tokens may be written out.
        """
        data, offsets = utf8(texts)
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data = (_SPACED if b"<|" in data.tobytes() else _LOWERED)[data]
        letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z")) & (data < 128)
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        at = np.flatnonzero(letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))) + 1
        offsets = offsets + np.searchsorted(at, offsets)
        data = np.insert(data, at, 0x20)
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Each piece's number among the distinct ones, the first piece of each row, and the ids of the distinct ones."""
        rows = pc.split_pattern(self._cut(texts), " ")
        words = rows.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        ids = list(map(self._known.get, distinct))
        for k, piece in enumerate(distinct):
            if ids[k] is None:
                ids[k] = self._known[piece] = self._piece(piece)
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy())])
        return words.indices.to_numpy(), first, ids

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text; 0 for a null."""
        index, first, ids = self._pieces(texts)
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.diff(np.concatenate([[0], np.cumsum(counts[index])])[first])

    def encode(self, texts: pa.Array, end: int | None = None) -> pa.Array:
        """The ids of each text as a list of ints, with ``end`` behind them if given."""
        index, first, ids = self._pieces(texts)
        if end is not None:  # one more piece behind each row
            index = np.insert(index, first[1:], len(ids))
            first = first + np.arange(len(first))
            ids.append(array("I", [end]).tobytes())
        counts = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        distinct = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(flat))
        taken = distinct.take(pa.array(index))
        return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[first]), taken.values)


_encoders: dict[int, WordTokens] = {}


def worker_encoder(vocabulary: bytes) -> WordTokens:
    """The Python worker's encoder for a vocabulary, made at first use."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = WordTokens(vocabulary)
    return _encoders[key]


def token_counts(documents: DataFrame, vocabulary: bytes, text_col: str = "text", id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_tokens`` (0 for a null), ``content`` (a hash of the lower-cased text) and the columns to keep."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    own = [*keep, "doc_id", "content"]
    rows = documents.select(*keep, F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.lower(text_col)).alias("content"), F.col(text_col).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for a, b in blocks(utf8(batch.column("_text"))[1], 4 << 20):
                part = batch.slice(a, b - a)
                yield pa.record_batch([*(part.column(c) for c in own), pa.array(encoder.lengths(part.column("_text")))], names=[*own, "n_tokens"])

    fields = [T.StructField(f.name, f.dataType) for f in rows.select(*own).schema]
    return rows.mapInArrow(count, T.StructType([*fields, T.StructField("n_tokens", T.LongType())]))
