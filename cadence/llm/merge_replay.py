"""Byte-level byte-pair encoding that replays all merges over many words at once, and decoding.

Texts are split into words by the tokenizer's pattern, and tokens never cross a word.  The words that a batch of
texts brings are laid out side by side as single bytes, each distinct word once.  An inverted index leads from
every merge to the positions of the pairs that it joins.  Merges are then applied in the order of their ranks,
each at all its positions in all words, and only the pairs beside a merged one are looked up again.  A word of n
bytes so takes about n steps, also where a whole text is a single word.

Merging never leaves a word and a worker keeps the words that it has met, in bounded memory, so texts stay in their
tasks and nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.llm.common import strings

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Words and tokens that a worker remembers before it starts anew.
MOST_WORDS, MOST_TOKENS = 800_000, 10_000_000
# A pair of tokens is one number: the first token above this many bits, the second below.
PAIR_BITS = 24
NO_MERGE = -1


class MergeReplay:
    """The ranks of a vocabulary and the words that a worker has encoded with them."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # All pairs of tokens that merge, and the token they merge into, which is also the rank of that merge.
        self.merges = {
            self.ranks[token[:cut]] << PAIR_BITS | self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks}
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.tokens = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in a row, and how many each word has.  No word is empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        count, starts = len(symbols), np.cumsum(sizes) - sizes
        # Neighbours of every symbol within its word; `count` and -1 stand for none.
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        after[starts + sizes - 1], before[starts] = count, -1

        # The merge of every symbol with the one after it, and the index from merges to positions.
        pair = np.full(count, NO_MERGE, np.int64)
        inner = np.flatnonzero(after < count)
        codes, place = np.unique(symbols[inner] << PAIR_BITS | symbols[inner + 1], return_inverse=True)
        pair[inner] = np.array([self.merges.get(code, NO_MERGE) for code in codes.tolist()], np.int64)[place]
        merging = inner[pair[inner] != NO_MERGE]
        merging = merging[np.argsort(pair[merging], kind="stable")]
        ranks, first = np.unique(pair[merging], return_index=True)
        index = {int(r): part.tolist() for r, part in zip(ranks, np.split(merging, first[1:]))}
        waiting = list(index)
        heapq.heapify(waiting)

        symbols, after, before, pair = symbols.tolist(), after.tolist(), before.tolist(), pair.tolist()
        merge_of, places_of = self.merges.get, index.get
        while waiting:
            rank = heapq.heappop(waiting)
            positions = sorted(index.pop(rank))
            for done, position in enumerate(positions):
                if pair[position] != rank:
                    continue  # an earlier merge took one of the two symbols
                right = after[position]
                end = after[position] = after[right]
                symbols[position], symbols[right], pair[right] = rank, -1, NO_MERGE
                earliest = rank
                if end < count:
                    before[end] = position
                    merge = pair[position] = merge_of(rank << PAIR_BITS | symbols[end], NO_MERGE)
                    if merge != NO_MERGE:
                        known = places_of(merge)
                        if known is None:
                            index[merge] = [position]
                            heapq.heappush(waiting, merge)
                        else:
                            known.append(position)
                        if merge < earliest:
                            earliest = merge
                else:
                    pair[position] = NO_MERGE
                left = before[position]
                if left >= 0:
                    merge = pair[left] = merge_of(symbols[left] << PAIR_BITS | rank, NO_MERGE)
                    if merge != NO_MERGE:
                        known = places_of(merge)
                        if known is None:
                            index[merge] = [left]
                            heapq.heappush(waiting, merge)
                        else:
                            known.append(left)
                        if merge < earliest:
                            earliest = merge
                if earliest < rank:
                    # The new pair comes first in its word, so the rest of this merge waits for it.
                    index[rank] = positions[done + 1:]
                    heapq.heappush(waiting, rank)
                    break

        left = np.array(symbols, np.int64)
        return left[left >= 0].astype(np.int32), np.add.reduceat(left >= 0, starts, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where each text ends in it."""
        if len(self.places) > MOST_WORDS or len(self.tokens) > MOST_TOKENS:
            self.forget()
        split = [SPLIT.findall(text) for text in texts]
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            tokens, sizes = self.replay([word.encode() for word in new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.tokens = np.concatenate([self.tokens, tokens])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        begin = self.ends[place]
        sizes = self.ends[place + 1] - begin
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # The tokens of all words in a row: a run of positions from where each word begins.
        positions = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)
        return self.tokens[positions], ends[np.cumsum([0, *map(len, split)])].astype(np.int32)


@lru_cache(maxsize=2)
def _replay(ranks_file: str) -> MergeReplay:
    return MergeReplay(ranks_file)


def encode(text: Column, ranks_file: str) -> Column:
    """Token ids of whole texts; a null text counts as empty and has none.

    `ranks_file` lists the tokens of the vocabulary in base64 with their ranks, and lies on every machine.
    Strings of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        tokens, ends = _replay(ranks_file).encode(strings(texts))
        return pa.ListArray.from_arrays(ends, tokens)

    return token_ids(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for.  Null ids give no bytes."""

    @F.arrow_udf("binary")
    def contents(rows: pa.Array) -> pa.Array:
        bytes_of = _replay(ranks_file).bytes_of.__getitem__
        tokens = rows.flatten().to_numpy()
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        return pa.array([b"".join(map(bytes_of, tokens[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return contents(ids)
