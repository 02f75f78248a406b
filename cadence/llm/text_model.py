"""Log probability of whole texts by prediction by partial matching, learned from the corpus.

The model is a trie of byte contexts.  It predicts the next byte from the five bytes before it.  If the byte never
followed them in training, the model escapes to the last four, then three, then two, and at last to all bytes alike.
The chance of an escape is that of a new symbol as often as distinct ones were seen; symbols that a longer context
already offered are excluded from the shorter ones, since they would have been predicted there.

The trie grows with the corpus and lies spread over many tasks, by the last two bytes of the context, so that all
shorter contexts of an entry lie in the same place.  Documents are dealt into blocks.  A block asks each shard once
for the distinct byte windows and words that its texts contain, and contributes its training counts with the same
message; the answers hold the finished log probabilities.  Nothing is broadcast and no row exists per byte or word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest


CONTEXT, SHORTEST = 5, 2
END = b"\n"
# Text per block, and text that is looked at in one go.
BLOCK_BYTES, STEP_BYTES = 16_000_000, 1_000_000
REQUEST = "block int, shard int, windows binary, window_counts binary, words binary, word_counts binary"
ANSWER = "block int, shard int, window_scores binary, word_counts binary, tokens long, distinct long"


def _byte(shift: int) -> np.uint64:
    return np.uint64(8 * shift)


def windows(data: bytes) -> np.ndarray:
    """For every byte, itself (lowest) and the five bytes before it, the nearest one highest.  What comes before
    the text counts as ends."""
    own = np.frombuffer(END * CONTEXT + data, np.uint8).astype(np.uint64)
    found = own[CONTEXT:].copy()
    for back in range(1, CONTEXT + 1):
        found |= own[CONTEXT - back: len(own) - back] << _byte(CONTEXT + 1 - back)
    return found


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _counted(keys: np.ndarray, weight: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys))) * weight


class Places:
    """Finds where keys stand in an array of distinct keys, by hashing."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        bits = max(int(4 * len(keys)).bit_length(), 4)
        left = np.arange(len(keys), dtype=np.int32)
        factor = 0x9E3779B97F4A7C15
        while len(left):
            factor = (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1
            table = np.zeros(1 << bits, np.int32)
            slots = (keys[left] * np.uint64(factor)) >> np.uint64(64 - bits)
            table[slots] = left
            self.tables.append((np.uint64(factor), np.uint64(64 - bits), table))
            left = left[table[slots] != left]

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """All of `wanted` must be among the keys."""
        factor, shift, table = self.tables[0]
        found = table[(wanted * factor) >> shift]
        for factor, shift, table in self.tables[1:]:
            wrong = np.flatnonzero(self.keys[found] != wanted)
            if not len(wrong):
                break
            found[wrong] = table[(wanted[wrong] * factor) >> shift]
        return found


def _tokens(text: str) -> list[bytes]:
    return [*text.encode("utf-8", "replace").lower().split(), END]


def _steps(table: pa.Table):
    """Rows of a block in a fixed order, a limited amount of text at a time: (row numbers, trained, tokens)."""
    trained = table["trained"].to_numpy()
    texts = table["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    for kind in (True, False):
        rows, held, size = [], [], 0
        for row in np.flatnonzero(trained == kind).tolist():
            rows.append(row)
            held.append(_tokens(texts[row].as_py() or ""))
            size += len(texts[row].as_py() or "")
            if size > STEP_BYTES:
                yield rows, kind, held
                rows, held, size = [], [], 0
        if rows:
            yield rows, kind, held


def _keys(held: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Byte windows of each text, and hashes of all their tokens in a row."""
    # Words are one space apart and the end mark follows the last word.
    own = [windows(b" ".join(tokens[:-1]) + END) for tokens in held]
    n = sum(map(len, held))
    return own, np.fromiter((xxh3_64_intdigest(token) for tokens in held for token in tokens), np.uint64, n)


def _window_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (((keys >> _byte(CONTEXT - 1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)


def _requests(shards: int):
    def ask(table: pa.Table) -> pa.Table:
        parts = ([], [])
        for _, trained, held in _steps(table):
            own, words = _keys(held)
            for part, keys in zip(parts, (np.concatenate(own), words)):
                part.append(_counted(keys, int(trained)))
        (windows_, window_counts), (words, word_counts) = (_totals(*map(np.concatenate, zip(*part))) for part in parts)
        block = table["block"][0].as_py()
        homes = _window_shard(windows_, shards), words % np.uint64(shards)
        rows = []
        for shard in range(shards):
            a, b = homes[0] == shard, homes[1] == shard
            rows.append((block, shard, windows_[a].tobytes(), window_counts[a].astype(np.int32).tobytes(), words[b].tobytes(), word_counts[b].astype(np.int32).tobytes()))
        types = (pa.int32(), pa.int32(), *[pa.binary()] * 4)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["block", "shard", "windows", "window_counts", "words", "word_counts"])

    return ask


def window_scores(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each distinct window, given the training counts of all of them."""
    score = np.zeros(len(keys))
    open_ = np.arange(len(keys))
    excluded_mass, excluded_types = np.zeros(len(keys)), np.zeros(len(keys))
    seen, seen_counts = keys[counts > 0], counts[counts > 0].astype(float)
    levels = {}
    for order in range(CONTEXT, SHORTEST - 1, -1):
        shorter = lambda k, order=order: (k >> _byte(CONTEXT + 1 - order)) << _byte(1) | (k & np.uint64(255))
        levels[order] = _totals(shorter(seen), seen_counts)
    for order in range(CONTEXT, SHORTEST - 1, -1):
        entries, entry_counts = levels[order]
        if not len(entries):
            break
        contexts = entries >> _byte(1)
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
        contexts, mass, types = contexts[first], np.add.reduceat(entry_counts, first), np.diff(np.append(first, len(entries)))
        own = keys[open_]
        context = own >> _byte(CONTEXT + 1 - order)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        known = contexts[at] == context
        entry = context << _byte(1) | (own & np.uint64(255))
        place = np.minimum(np.searchsorted(entries, entry), len(entries) - 1)
        hit = entries[place] == entry
        new = types[at] - excluded_types[open_]
        total = mass[at] - excluded_mass[open_] + new
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(hit, np.log10(entry_counts[place] / total), np.where(known & (new > 0), np.log10(new / total), 0.0))
        score[open_] += gain
        if order > SHORTEST:
            # What the symbols of each context amount to in the next shorter one.
            lower, lower_counts = levels[order - 1]
            up = (entries >> _byte(2)) << _byte(1) | (entries & np.uint64(255))
            offered = np.add.reduceat(lower_counts[np.searchsorted(lower, up)], first)
            excluded_mass[open_] = np.where(known, offered[at], 0)
        excluded_types[open_] = np.where(known, types[at], 0)
        open_ = open_[~hit]
    score[open_] -= np.log10(np.maximum(256 - excluded_types[open_], 1))
    return score


def _answer(table: pa.Table) -> pa.Table:
    """What one shard of the trie and of the vocabulary tells every block."""
    read = lambda name, kind: [np.frombuffer(value, kind) for value in table[name].to_pylist()]
    asked, words = read("windows", np.uint64), read("words", np.uint64)
    keys, counts = _totals(np.concatenate(asked), np.concatenate(read("window_counts", np.int32)).astype(np.int64))
    scores = window_scores(keys, counts).astype(np.float32)
    vocabulary, word_counts = _totals(np.concatenate(words), np.concatenate(read("word_counts", np.int32)).astype(np.int64))
    n = len(table)
    return pa.table([
        table["block"], table["shard"],
        pa.array([scores[np.searchsorted(keys, own)].tobytes() for own in asked], pa.binary()),
        pa.array([word_counts[np.searchsorted(vocabulary, own)].tobytes() for own in words], pa.binary()),
        pa.array([int(word_counts.sum())] * n, pa.int64()), pa.array([int((word_counts > 0).sum())] * n, pa.int64()),
    ], ["block", "shard", "window_scores", "word_counts", "tokens", "distinct"])


def _scores(shards: int):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = ([], [])
        for _, _, held in _steps(table):
            own, words = _keys(held)
            for part, keys in zip(parts, (np.concatenate(own), words)):
                part.append(_counted(keys, 0)[0])
        asked = [_counted(np.concatenate(part), 0)[0] for part in parts]
        found = np.zeros(len(asked[0]), np.float32), np.zeros(len(asked[1]), np.int64)
        homes = _window_shard(asked[0], shards), asked[1] % np.uint64(shards)
        for row in answers.to_pylist():
            for values, home, name in zip(found, homes, ("window_scores", "word_counts")):
                values[home == row["shard"]] = np.frombuffer(row[name], values.dtype)
        tokens, distinct = (sum(answers[name].to_pylist()) for name in ("tokens", "distinct"))
        places = [Places(keys) for keys in asked]
        base = np.log10((found[1] + 1) / (tokens + distinct + 1))
        columns = {name: np.zeros(len(table), kind) for name, kind in (("n_tokens", np.int64), ("n_known", np.int64), ("base_score", float), ("score", float))}
        for rows, _, held in _steps(table):
            own, words = _keys(held)
            sizes = np.array([len(t) for t in held])
            starts = np.cumsum(sizes) - sizes
            at = places[1].of(words)
            columns["n_tokens"][rows] = sizes
            columns["n_known"][rows] = np.add.reduceat((found[1][at] > 0).astype(np.int64), starts)
            columns["base_score"][rows] = np.add.reduceat(base[at], starts)
            columns["score"][rows] = [found[0][places[0].of(keys)].sum(dtype=float) for keys in own]
        train_tokens = pa.array([tokens] * len(table), pa.int64())
        return pa.table([table["doc_id"], table["trained"], train_tokens, *map(pa.array, columns.values())], ["doc_id", "trained", "train_tokens", *columns])

    return score


def text_scores(documents: DataFrame, trained: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of all `documents` (doc_id, text) by a model of those where `trained` holds.

    Returns doc_id, trained, train_tokens, n_tokens, n_known, base_score and score.  Tokens are the lower-cased words
    of a text and its end; `base_score` is the log10 probability of the tokens by their smoothed training counts and
    `score` that of the text by the byte model.  A null or empty text consists of its end.  A null in `trained`
    counts as false.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    requests = rows.groupBy("block").applyInArrow(_requests(blocks), REQUEST)
    answers = requests.groupBy("shard").applyInArrow(_answer, ANSWER)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(blocks), "doc_id long, trained boolean, train_tokens long, n_tokens long, n_known long, base_score double, score double")
