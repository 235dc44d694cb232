"""Byte-pair encoding of text columns with the tokenizers library, and decoding.

Byte-level vocabularies spell every byte as one printable character, so any
text round-trips.  ``encode`` returns ids, ``encode_with_offsets`` also the
character span of every token; ``decode`` gives back the exact bytes and
``decode_text`` a string in which a character cut in two by a token boundary
at either end becomes U+FFFD.

Null and empty texts encode to no ids, null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.words import IS_SPACE, SHORT_SLICE_BYTES, HashMemo, Texts, hash_spans, text_slices

MEMO_BITS = 21
MEMO_IDS = 8 << 20

_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_WORD[list(b"!#$%&()*,./:;?@")] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(path: str) -> str:
    """Serialised byte-level tokenizer whose merges follow the ranks in ``path``."""
    ranks = read_ranks(path)
    letters = byte_characters()

    def spell(token: bytes) -> str:
        return "".join(letters[b] for b in token)

    def last_merge(token: bytes) -> list[bytes]:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    merges = [[spell(p) for p in last_merge(token)] for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True},
        "post_processor": None, "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {spell(token): rank for token, rank in ranks.items()}, "merges": merges}})


def read_tokenizer(path: str) -> str:
    """Serialised tokenizer from a tokenizers JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def segment_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which texts can be cut without changing their tokens.

    Tokens never reach over the edge before a lone white-space character.  A
    space goes with the word after it; other white space stands alone, unless
    the next character may be a wide white space that would join it.  Nor do
    tokens reach from a letter into a punctuation mark.
    """
    data, offsets = texts.data, texts.offsets
    space = np.zeros(len(data) + 2, dtype=bool)
    space[1:-1] = IS_SPACE[data]
    lone = np.flatnonzero(space[1:-1] & ~space[:-2] & ~space[2:])
    lone = lone[(lone > 0) & (lone < len(data) - 1)]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    lone = lone[~edges[lone] & ~edges[lone + 1]]
    edges[lone] = True
    edges[lone[(data[lone] != 0x20) & (data[lone + 1] < 0x80)] + 1] = True
    edges[1:-1] |= _ENDS_WORD[data[1:]] & _LETTER[data[:-1]]
    return np.flatnonzero(edges[:len(data)])


class SegmentEncoder:
    """Encodes texts segment by segment and remembers the ids of segments seen before."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.memo = HashMemo(MEMO_BITS)
        self.ids = np.zeros(1 << 20, dtype=np.int32)
        self.used = 0

    def _learn(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Encode distinct segments; returns where their ids lie, as position * 2^24 + count."""
        raw = texts.data.tobytes()
        places = np.zeros(len(start), dtype=np.int64)
        for first in range(0, len(start), 2_000):
            part = [raw[a:b].decode() for a, b in zip(start[first:first + 2_000].tolist(), end[first:first + 2_000].tolist())]
            rows = [found.ids for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
            total = int(sizes.sum())
            while self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=total)
            places[first:first + len(part)] = ((self.used + np.cumsum(sizes) - sizes) << 24) + sizes
            self.used += total
        return places

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts in a row."""
        if self.used > MEMO_IDS:
            self._forget()
        start = segment_starts(texts)
        end = np.append(start[1:], len(texts.data))[:len(start)]
        hashes = hash_spans(texts.data, start, end)
        places, missing = self.memo.find(hashes)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found = self._learn(texts, start[missing[at]], end[missing[at]])
            places[missing] = found[back]
            short = (end - start)[missing[at]] <= 64
            self.memo.add(new[short], found[short])
        sizes = places & 0xFFFFFF
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        ids = self.ids[np.repeat((places >> 24) - (after - sizes), sizes) + np.arange(total)]
        before = np.concatenate([[0], after])[np.searchsorted(start, texts.offsets)]
        return np.diff(before), ids


@lru_cache(maxsize=2)
def segment_encoder(tokenizer: str) -> SegmentEncoder:
    """One encoder per tokenizer and Python worker."""
    return SegmentEncoder(tokenizer)


def _encode_batch(encoder: SegmentEncoder, texts: pa.Array) -> pa.ListArray:
    parts = [encoder.encode(part) for part in text_slices(texts, SHORT_SLICE_BYTES)]
    sizes = np.concatenate([[0], *(sizes for sizes, _ in parts)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)),
                                    pa.array(np.concatenate([np.zeros(0, np.int32), *(found for _, found in parts)])))


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column (``array<int>``)."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = segment_encoder(tokenizer)
        for batch in batches:
            yield _encode_batch(encoder, batch)

    return ids(text)


def encode_with_offsets(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column as ``array<struct<id, start, end>>`` with character spans."""

    @F.arrow_udf("array<struct<id:int,start:int,end:int>>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Tokenizer.from_str(tokenizer)
        kind = pa.list_(pa.struct([("id", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = []
            for part in text_slices(batch):
                for found in coder.encode_batch(batch[part.first:part.last].fill_null("").to_pylist(),
                                                add_special_tokens=False):
                    rows.append([{"id": i, "start": a, "end": b} for i, (a, b) in zip(found.ids, found.offsets)])
            yield pa.array(rows, type=kind)

    return tokens(text)


@lru_cache(maxsize=2)
def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of every id, by reversing the byte-to-character table."""
    byte_of = {character: b for b, character in enumerate(byte_characters())}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        table[number] = bytes(byte_of[c] for c in token)
    return table


def _decode_batch(table: list[bytes], ids: pa.ListArray) -> pa.Array:
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    return pa.array([b"".join(map(table.__getitem__, values[a:b].tolist())) for a, b in zip(offsets, offsets[1:])], type=pa.binary())


def decode(ids: Column, tokenizer: str) -> Column:
    """The exact bytes that a column of byte-level ids stands for (``binary``)."""

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(tokenizer)
        for batch in batches:
            yield _decode_batch(table, batch)

    return raw(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, tokenizer: str) -> Column:
    """The token ids of a text column and the exact bytes they stand for (``struct<ids, decoded>``).

    The same as ``encode`` and then ``decode``, with one Python worker per task instead of two.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, table = segment_encoder(tokenizer), token_bytes(tokenizer)
        for batch in batches:
            ids = _encode_batch(encoder, batch)
            yield pa.StructArray.from_arrays([ids, _decode_batch(table, ids)], names=["ids", "decoded"])

    return both(text)


def decode_text(ids: Column, tokenizer: str) -> Column:
    """Decoded text; bytes of a character whose other tokens are missing become U+FFFD."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row.decode("utf-8", errors="replace") for row in batch.to_pylist()], type=pa.string())

    return text(decode(ids, tokenizer))
