"""Byte-level BPE: encode whole columns of text to token ids, and ids back to bytes.

Texts are cut into words by the split pattern of the public 50k vocabularies. The distinct
words of a block of documents are then encoded together by replaying the merges: an inverted
index holds, for every token pair, the positions where it stands, and the pairs are applied
from the lowest rank up. A merge touches only its own positions and their neighbours, whose
new pairs join the index. The result equals encoding each word alone, lowest rank first.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pnlbook.llm.buffers import binary_array, column_bytes, distinct, expand, groups, lookup, text_pieces

# The split pattern that belongs to the vocabulary files; _word_starts() applies it to whole arrays.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NONE = np.iinfo(np.int32).max
# Text whose distinct words are encoded together.
BLOCK_BYTES = 2 << 20
# Text that is cut into words together; this takes thirty times its size.
SPLIT_BYTES = 1 << 18
# Token ids that are decoded together.
PIECE_IDS = 1 << 18


class MergeTable:
    """The ranks of a vocabulary file: one line per token, its bytes in base64 and its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        # Tokens that can take part in a merge of a lower rank than their own.
        first = np.full(self.size, _NONE, np.int32)
        np.minimum.at(first, self.pairs // self.size, self.ranks)
        np.minimum.at(first, self.pairs % self.size, self.ranks)
        self.reopens = first < np.arange(self.size)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = lookup(self.pairs, left.astype(np.int64) * self.size + right)
        return np.where(at >= 0, self.ranks[at], _NONE)


def _character_classes() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    points = np.append(np.arange(0xD800, dtype=np.uint32), np.arange(0xE000, 0x110000, dtype=np.uint32))
    letters = points.tobytes().decode("utf-32-le")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, letters):
            kinds[points[run.start():run.end()]] = kind
    return kinds


_classes: list[np.ndarray] = []


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Byte positions where the matches of SPLIT_PATTERN start; texts meet at ``ends``."""
    if not _classes:
        _classes.append(_character_classes())
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes[0][points]
    opens = np.zeros(len(points) + 1, bool)
    opens[np.searchsorted(places, ends)] = True
    start = opens[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word starts a match; a plain space takes the word along.
    led = np.flatnonzero(start[1:] & ~opens[1:-1] & (kind[1:] != _SPACE) & (kind[:-1] == _SPACE)) + 1
    start[led - 1] = True
    start[led[points[led - 1] == 32]] = False
    quotes = np.flatnonzero(start & (points == ord("'")))
    padded, ahead = np.append(points, [0, 0, 0]), np.append(opens, [True, True, True])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~ahead[quotes + 1]
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~ahead[quotes + 1] & ~ahead[quotes + 2]
    for at, size in ((quotes[short], 2), (quotes[long], 3)):
        start[at + 1] = False
        rest = at + size
        start[rest[rest < len(start)]] = True
    return places[start]


def replay_merges(data: np.ndarray, ends: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words in ``data``, and how many each word has."""
    n = len(data)
    token = np.append(table.of_byte[data], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[1:] - 1] = n
    before[ends[:-1]] = n
    rank = np.full(n + 1, _NONE, np.int32)
    waiting: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def enter(at: np.ndarray) -> None:
        at = at[at < n]
        found = np.where(after[at] < n, table.rank(token[at], token[after[at]]), _NONE)
        rank[at] = found
        at, found = at[found < _NONE], found[found < _NONE]
        order = np.argsort(found, kind="stable")
        at = at[order]
        kinds, cuts = groups(found[order])
        cuts = cuts.tolist()
        for r, low, high in zip(kinds.tolist(), cuts, cuts[1:]):
            if r not in waiting:
                waiting[r] = []
                heapq.heappush(heap, r)
            waiting[r].append(at[low:high])

    def held_back(r: int, at: np.ndarray) -> np.ndarray:
        """The places that come after one, in the same word, whose merge opens a lower-ranked pair."""
        merged = np.full(len(at), r)
        left, right = before[at], after[after[at]]
        lowest = np.minimum(np.where(left < n, table.rank(token[left], merged), _NONE),
                            np.where(right < n, table.rank(merged, token[right]), _NONE))
        opening = (lowest < r) | (table.rank(merged[:1], merged[:1]) < r)
        word = np.searchsorted(ends, at, side="right")
        earlier = np.cumsum(opening) - opening
        return earlier > earlier[np.searchsorted(word, word)]

    for low in range(0, n, 1 << 16):
        enter(np.arange(low, min(low + (1 << 16), n)))
    while heap:
        r = heapq.heappop(heap)
        at = np.concatenate(waiting.pop(r))
        at = distinct(at[rank[at] == r])
        if not len(at):
            continue
        if table.reopens[r] and len(at) > 1:
            # Where the merged token enters a pair of lower rank, that pair goes before the word's next place.
            held = held_back(r, at)
            if held.any():
                waiting[r] = [at[held]]
                heapq.heappush(heap, r)
                at = at[~held]
        touching = np.append(False, after[at[:-1]] == at[1:])
        if touching.any():
            # In a run of equal tokens every second place merges, from the left.
            steps = np.arange(len(at))
            at = at[(steps - np.maximum.accumulate(np.where(touching, 0, steps))) % 2 == 0]
        right = after[at]
        rank[right] = _NONE
        token[right] = -1
        token[at] = r
        after[at] = after[right]
        before[after[at]] = at
        enter(distinct(np.concatenate((at, before[at]))))
    alive = token[:n] >= 0
    counts = np.diff(np.append(0, np.cumsum(alive))[ends])
    return token[:n][alive], counts


def encode_column(column: pa.Array, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a column of text, and the n + 1 boundaries between its rows."""
    data, ends = column_bytes(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
    try:
        _, cuts = groups(ends[:-1] // SPLIT_BYTES)
        starts = np.concatenate([_word_starts(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]) + ends[a] for a, b in zip(cuts, cuts[1:])])
    except UnicodeDecodeError:
        # Bytes that are no UTF-8 become the replacement character.
        texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(ends, ends[1:])]
        return encode_column(pa.array(texts, pa.string()), table)
    words = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    known = words.dictionary
    whole = pc.index_in(known, table.tokens).fill_null(-1).to_numpy(zero_copy_only=False)
    counts = np.ones(len(known), np.int64)
    open_words = np.flatnonzero(whole < 0)
    tokens, sizes = replay_merges(*column_bytes(known.take(pa.array(open_words))), table)
    counts[open_words] = sizes
    begin = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.int32)
    ids[begin[whole >= 0]] = whole[whole >= 0]
    ids[expand(begin[open_words], sizes)] = tokens
    index = words.indices.to_numpy()
    row_ends = np.append(0, np.cumsum(counts[index]))[np.searchsorted(starts, ends)]
    return ids[expand(begin[index], counts[index])], row_ends


def _extended(df: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    df = df.drop(name)
    return df, T.StructType([*df.schema.fields, T.StructField(name, kind)])


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with each text's token ids, without special tokens; null and empty texts have none.

    A column already called ``ids_column`` is replaced.
    """
    table = MergeTable(ranks_path)
    docs, schema = _extended(docs, ids_column, T.ArrayType(T.IntegerType()))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, text_column, BLOCK_BYTES):
            ids, ends = encode_column(piece.column(text_column), table)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*piece.columns, lists], [*piece.schema.names, ids_column])

    return docs.mapInArrow(rows, schema)


def decoded_pieces(batches: Iterable[pa.RecordBatch], tokens: pa.Array, ids_column: str,
                   bytes_column: str) -> Iterator[pa.RecordBatch]:
    """The batches with their ids' bytes, cut so that about ``PIECE_IDS`` ids, or one row, are decoded at a time."""
    sizes = np.diff(column_bytes(tokens)[1])
    for piece in text_pieces(batches, ids_column, PIECE_IDS):
        lists = piece.column(ids_column)
        ids = lists.flatten()
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)))
        byte_ends = np.append(0, np.cumsum(sizes[ids.to_numpy()]))[ends]
        data, _ = column_bytes(tokens.take(ids))
        yield pa.RecordBatch.from_arrays([*piece.columns, binary_array(data, byte_ends)],
                                         [*piece.schema.names, bytes_column])


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for; a null list gives no bytes."""
    tokens = MergeTable(ranks_path).tokens
    encoded, schema = _extended(encoded, bytes_column, T.BinaryType())
    return encoded.mapInArrow(lambda batches: decoded_pieces(batches, tokens, ids_column, bytes_column), schema)
