"""Find test passages in training documents with a positional inverted index.

``build_index`` turns the documents into index segments. A segment covers a few megabytes
of text and holds, for every word in it, the sorted positions where the word stands. The
segments are stored in the shared folder and searched where they lie: the test phrases go
to them in blocks of bounded size, so neither postings nor documents are shuffled, and a
word found in every document is spread over all segments. Within a segment a phrase starts
from the positions of its rarest word; the lists of its other words, each shifted by the
word's place in the phrase, are intersected with them from rare to frequent.

Words are maximal runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlbook.llm.buffers import column_bytes, cut, expand, groups, lookup, release_memory, span_hashes, spans_of, text_pieces
from pnlbook.llm.shared import stored

WINDOW_WORDS = 13
BLOCK_WORDS = 1_000_000
SEGMENT_BYTES = 2 << 20
INDEX = ("segment long, doc_ids array<long>, n_words array<int>, words binary, list_ends binary, positions binary")
MATCHES = ("segment long, doc int, doc_id long, n_words long, "
           "spans array<struct<start: int, end: int>>, item_ids array<string>")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and how many words each text has."""
    data, ends = column_bytes(column)
    data = _LOWER[data]
    starts, stops = spans_of(_IS_WORD[data], ends)
    return span_hashes(data, starts, stops), np.diff(np.searchsorted(starts, ends))


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings of all words of all documents, one row per segment, in columns ``INDEX``.

    Positions count words through the segment and skip one number after each document, so
    that no phrase runs from one document into the next. A null text has no words. The index is
    stored at once, so that every search sees the same segments.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(text_pieces(batches, "text", SEGMENT_BYTES)):
            # Hashing takes many times the text's size, so it goes by smaller parts than a segment.
            words = [text_words(part.column("text")) for part in cut(piece, "text", SEGMENT_BYTES // 8)]
            hashes, counts = map(np.concatenate, zip(*words))
            positions = np.arange(len(hashes), dtype=np.int64) + np.repeat(np.arange(len(counts)), counts)
            order = np.argsort(hashes)
            words, ends = groups(hashes[order])
            # Equal words may have come out of order: sort by list, then by position.
            keys = np.sort(np.repeat(np.arange(len(words)) << 32, np.diff(ends)) | positions[order])
            yield pa.RecordBatch.from_arrays([
                pa.array([first + number]), pa.array([piece.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([counts.astype(np.int32)], pa.list_(pa.int32())), pa.array([words.tobytes()]),
                pa.array([ends.astype(np.int32).tobytes()]), pa.array([keys.astype(np.int32).tobytes()]),
            ], ["segment", "doc_ids", "n_words", "words", "list_ends", "positions"])

    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return stored(docs.mapInArrow(segments, INDEX))


class _Postings:
    """One segment's lists, as sorted (list number, position) keys."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.ends = np.frombuffer(row["list_ends"], np.int32).astype(np.int64)
        self.positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
        self.keys = np.repeat(np.arange(len(self.words)) << 32, np.diff(self.ends)) | self.positions
        self.n_words = np.array(row["n_words"], np.int64)
        self.doc_starts = np.cumsum(self.n_words + 1) - self.n_words - 1

    def lengths(self, lists: np.ndarray) -> np.ndarray:
        return np.where(lists >= 0, self.ends[lists + 1] - self.ends[lists], 0)

    def has(self, lists: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return lookup(self.keys, (lists << 32) | positions) >= 0


def _find_phrases(index: _Postings, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every exact occurrence: its first position and the phrase's row in ``phrases``.

    ``phrases`` holds one phrase per row, filled up with zeros beyond its size.
    """
    known, where = np.unique(phrases, return_inverse=True)
    lists = lookup(index.words, known)[where.reshape(phrases.shape)]
    used = np.arange(phrases.shape[1]) < sizes[:, None]
    lengths = np.where(used, index.lengths(lists), np.iinfo(np.int64).max)
    rare_first = np.argsort(lengths, axis=1, kind="stable")
    rarest = rare_first[:, 0]
    rows = np.flatnonzero(lengths[np.arange(len(phrases)), rarest] > 0)
    counts = lengths[rows, rarest[rows]]
    begin = index.positions[expand(index.ends[lists[rows, rarest[rows]]], counts)] - np.repeat(rarest[rows], counts)
    row = np.repeat(rows, counts)
    row, begin = row[begin >= 0], begin[begin >= 0]
    for step in range(1, phrases.shape[1]):
        place = rare_first[row, step]
        fits = (step >= sizes[row]) | ((lists[row, place] >= 0) & index.has(lists[row, place], begin + place))
        row, begin = row[fits], begin[fits]
    return begin, row


def _find_near(index: _Postings, phrases: np.ndarray, sizes: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a phrase's rarest word with all of its other words at most ``slack`` words off.

    A phrase's word counts as near if it stands within ``slack`` positions of where the exact
    phrase would have it, in the same document.
    """
    found = []
    for number, (phrase, size) in enumerate(zip(phrases, sizes)):
        lists = lookup(index.words, phrase[:size])
        if (lists < 0).any():
            continue
        order = np.argsort(index.lengths(lists), kind="stable")
        begin = index.positions[index.ends[lists[order[0]]]:index.ends[lists[order[0]] + 1]] - order[0]
        doc = np.searchsorted(index.doc_starts, begin + order[0], side="right") - 1
        for place in order[1:]:
            own = index.positions[index.ends[lists[place]]:index.ends[lists[place] + 1]]
            low = np.maximum(begin + place - slack, index.doc_starts[doc])
            high = np.minimum(begin + place + slack, index.doc_starts[doc] + index.n_words[doc] - 1)
            near = np.searchsorted(own, high, side="right") > np.searchsorted(own, low)
            begin, doc = begin[near], doc[near]
        low = np.maximum(begin, index.doc_starts[doc])
        found.append((low, np.full(len(low), number)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _blocks(items: DataFrame, width: int | None, block_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The test items' phrases in blocks of about ``block_words`` words: words, sizes, item ids.

    The phrases of an item are all its runs of ``width`` words; an item with fewer words is
    one phrase. With ``width`` None every item is one phrase. Items without words have none.
    """
    phrases: list[np.ndarray] = []
    names: list[str] = []
    total = 0

    def block():
        table = np.zeros((len(phrases), max(map(len, phrases))), np.uint64)
        for row, phrase in zip(table, phrases):
            row[:len(phrase)] = phrase
        return table, np.array([len(x) for x in phrases]), np.array(names, object)

    for item_id, text in items.toLocalIterator():
        words, _ = text_words(pa.array([text], pa.string()))
        size = min(width or len(words), len(words))
        for at in range(len(words) - size + 1 if size else 0):
            phrases.append(words[at:at + size])
            names.append(item_id)
            total += size
            if total >= block_words:
                yield block()
                phrases, names, total = [], [], 0
    if phrases:
        yield block()


def _search(index: DataFrame, block, find: Callable) -> DataFrame:
    phrases, sizes, names = block

    def matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                # One segment at a time, as each is some megabytes.
                row = batch.slice(at, 1).to_pylist()[0]
                postings = _Postings(row)
                begin, phrase = find(postings, phrases, sizes)
                order = np.argsort(begin, kind="stable")
                begin, phrase = begin[order], phrase[order]
                doc = np.searchsorted(postings.doc_starts, begin, side="right") - 1
                cuts = np.searchsorted(doc, np.arange(len(postings.n_words) + 1))
                local = begin - postings.doc_starts[doc]
                stop = np.minimum(local + sizes[phrase], postings.n_words[doc])
                out = []
                for d, doc_id in enumerate(row["doc_ids"]):
                    own = slice(cuts[d], cuts[d + 1])
                    spans = [] if cuts[d] == cuts[d + 1] else _joined(local[own], stop[own])
                    out.append({"segment": row["segment"], "doc": d, "doc_id": doc_id, "n_words": int(postings.n_words[d]),
                                "spans": spans, "item_ids": sorted({x for x in names[phrase[own]] if x is not None})})
                yield pa.RecordBatch.from_pylist(out, _MATCH_SCHEMA)
        release_memory()

    return index.mapInArrow(matches, MATCHES)


_MATCH_SCHEMA = pa.schema([
    ("segment", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("item_ids", pa.list_(pa.string()))])


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Overlapping spans, sorted by start, joined into disjoint ones."""
    reach = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[first], reach[np.append(first[1:], len(starts)) - 1])]


def _all_blocks(index: DataFrame, items: DataFrame, id_column: str, text_column: str, width: int | None,
                find: Callable, block_words: int) -> DataFrame:
    items = items.select(F.col(id_column).cast("string"), F.col(text_column))
    found = None
    for block in _blocks(items, width, block_words):
        if found is not None:
            found = stored(found)
        part = _search(index, block, find)
        found = part if found is None else (
            found.unionByName(part).groupBy("segment", "doc", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")))
    if found is None:
        empty = (np.zeros((0, 1), np.uint64), np.zeros(0, np.int64), np.zeros(0, object))
        found = _search(index, empty, lambda *_: (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    return found


def phrase_matches(index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                   width: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Exact occurrences of any ``width`` consecutive words of a test item, per document.

    One row per indexed document, also without a match: its word count, the word spans that
    matches cover, and the sorted distinct ids of the matching items. Items with a null id
    mark spans but give no id. ``items`` is read in blocks of about ``block_words`` words.
    """
    return _all_blocks(index, items, id_column, text_column, width, _find_phrases, block_words)


def proximity_matches(index: DataFrame, items: DataFrame, slack: int, id_column: str = "item_id",
                      text_column: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Places with all words of an item, each at most ``slack`` words from where the exact text has it."""
    return _all_blocks(index, items, id_column, text_column, None,
                       lambda *x: _find_near(*x, slack), block_words)


def covered(spans: Column) -> Column:
    """How many positions the spans cover, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda sofar, x: F.struct(
        (sofar.n + F.greatest(F.lit(0), x.end - F.greatest(sofar.reach, x.start))).alias("n"),
        F.greatest(sofar.reach, x.end).alias("reach")), lambda sofar: sofar.n)


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each document's matches with the test items and whether it is contaminated.

    A document is contaminated if at least a twentieth of its words, and one at least, lies
    in runs of ``width`` words shared with an item.
    """
    found = phrase_matches(build_index(docs), items, width=width)
    return found.withColumn("n_hit", covered("spans")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged; each is judged by its own text, whatever its id."""
    marked = docs.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    bad = contamination(marked.select(F.col("_text").alias("doc_id"), "text"), items).where("contaminated")
    return marked.join(bad.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(docs.columns)
