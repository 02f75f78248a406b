"""Byte-pair encoding of whole texts with reuse of content-defined chunks, and decoding.

Texts are cut where a rolling hash of the last eight bytes hits a fixed pattern.  Cuts depend on the content
alone, so a passage that several documents share yields the same chunks in each of them, wherever it stands.
A chunk that was met before is not encoded again.

Tokens may cross a cut.  No token crosses a place where white space follows a visible ASCII character, and
what stands after such a place never changes the tokens before it, nor the reverse: the split pattern of the
tokenizer starts afresh there.  So a chunk keeps the tokens between its first and its last such place, and the
text around each join, from the last place of one chunk to the first of a later one, is encoded again as one
piece.  That piece grows until both its ends agree with the encoding of the whole text.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import utf8

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One cut in so many bytes on average.
CHUNK_BYTES = 512
# Bytes of chunks that a worker remembers before it starts anew.
MEMORY_BYTES = 48_000_000


class ChunkEncoder:
    """The tokenizer of one worker and the chunks that it has encoded."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as file:
            self.special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self.bpe = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.bytes_of = {rank: token for token, rank in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.chunks: dict[bytes, tuple[int, int, np.ndarray]] = {}
        self.held = 0

    def piece(self, data: bytes) -> np.ndarray:
        if not data:
            return np.zeros(0, np.int32)
        return np.array(self.bpe.encode(data.decode("utf-8"), allowed_special="all"), np.int32)

    def chunk(self, data: bytes) -> tuple[int, int, np.ndarray]:
        """Where the first and the last safe place of a chunk lie, and the tokens between them."""
        found = self.chunks.get(data)
        if found is None:
            own = np.frombuffer(data, np.uint8)
            safe = np.flatnonzero(((own[1:] == 32) | (own[1:] == 10)) & (own[:-1] > 32) & (own[:-1] < 127)) + 1
            first, last = (int(safe[0]), int(safe[-1])) if len(safe) else (len(data), len(data))
            found = first, last, self.piece(data[first:last])
            self.held += len(data) + 4 * len(found[2]) + 300
            if self.held > MEMORY_BYTES:
                self.chunks, self.held = {}, 0
            self.chunks[data] = found
        return found

    def encode(self, data: bytes, cuts: np.ndarray) -> np.ndarray:
        """Tokens of a text that is cut at `cuts`."""
        parts, open_text = [], b""
        for begin, end in zip([0, *cuts], [*cuts, len(data)]):
            chunk = data[begin:end]
            first, last, tokens = self.chunk(chunk)
            open_text += chunk[:first]
            if first < len(chunk):
                parts += [self.piece(open_text), tokens]
                open_text = chunk[last:]
        return np.concatenate([*parts, self.piece(open_text)])


@lru_cache(maxsize=2)
def _encoder(folder: str) -> ChunkEncoder:
    return ChunkEncoder(folder)


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the rolling hash of the eight bytes before them asks for a cut, never inside a character."""
    if len(data) < 16:
        return np.zeros(0, np.int64)
    two = data[1:] * np.uint32(0x9E3779B1) + data[:-1]
    four = two[2:] * np.uint32(0x85EBCA77) + (two[:-2] ^ (two[:-2] >> np.uint32(13)))
    eight = four[4:] * np.uint32(0xC2B2AE3D) + (four[:-4] ^ (four[:-4] >> np.uint32(16)))
    cuts = np.flatnonzero((eight ^ (eight >> np.uint32(15))) % np.uint32(CHUNK_BYTES) == 0) + 8
    cuts = cuts[cuts < len(data)]
    return cuts[(data[cuts] & 0xC0) != 0x80]


def encode(text: Column, folder: str) -> Column:
    """Token ids of whole texts; a null text counts as empty and has none.

    `folder` holds the vocabulary files on every machine.  Strings of special tokens in a text become those
    tokens.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(folder)
        data, ends = utf8(texts)
        found = [encoder.encode(own.tobytes(), chunk_cuts(own)) for own in map(data.__getitem__, map(slice, ends[:-1], ends[1:]))]
        sizes = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(sizes, np.concatenate([np.zeros(0, np.int32), *found]))

    return token_ids(text)


def decode(ids: Column, folder: str) -> Column:
    """The texts that token ids stand for.  Null ids give an empty text, and bytes that form no character
    the replacement character."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        bytes_of = _encoder(folder).bytes_of.__getitem__
        tokens = rows.flatten().to_numpy()
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        joined = (b"".join(map(bytes_of, tokens[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:]))
        return pa.array([text.decode("utf-8", "replace") for text in joined], pa.string())

    return texts(ids)


def gather_similar(documents: DataFrame) -> DataFrame:
    """The same rows, dealt so that documents which share passages tend to meet in one task.

    Rows are dealt by the smallest hash of a line of their text, which near copies have in common.  Spark
    splits a task that gets too many rows, so a text with very many copies is no bottleneck.
    """
    line = F.array_min(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.xxhash64(x)))
    return documents.withColumn("_line", line).hint("rebalance", "_line").drop("_line")
