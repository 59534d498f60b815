"""Delete runs of lines that already stand earlier in the corpus.

A block is a line with the lines after it, up to ``MIN_WORDS`` words in all. Winnowing picks
the blocks to compare: of every ``WINDOW`` successive blocks in a document the one with the
smallest hash, and besides every block of a single line and every block whose window has over
``SURE_WORDS`` words or is cut short by the document's end. A repeated run of ``SURE_WORDS``
words holds its first block's window, so that both documents pick the same block of it, or the
window reaches beyond the run in both, which then pick the first block itself. So every such
run is found, and every repeated line of ``MIN_WORDS`` words.

Each picked block is joined with the first place in the corpus that has it, never with all of
its places, and the match is extended line by line both ways. The later run goes. A deleted
line always has an equal one at an earlier place, so one copy of everything stays.

Documents are ordered by id, nulls first. Rows with the same id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlbook.llm.buffers import column_bytes, span_hashes, spans_of, text_pieces
from pnlbook.llm.shared import stored

MIN_WORDS = 20
WINDOW = 4
SURE_WORDS = 50
_LINES = "doc struct<id: bigint, text: bigint>, lines binary, words binary, blocks array<struct<hash: bigint, line: int>>"
_NOT_BLANK = np.ones(256, bool)
_NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False


def _key(id_column: str, text_column: str) -> Column:
    return F.struct(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text"))


def picked_blocks(lines: np.ndarray, words: np.ndarray, docs: np.ndarray, min_words: int, window: int) -> np.ndarray:
    """Hashes of the blocks at the picked lines, 0 elsewhere; ``docs`` numbers each line's document."""
    before = np.append(0, np.cumsum(words))
    stop = np.searchsorted(before, before[:-1] + min_words)
    full = (stop <= len(lines)) & (words > 0)
    full[full] = docs[stop[full] - 1] == docs[full]
    at = np.flatnonzero(full)
    hashes = span_hashes(lines, at, stop[at])
    own = docs[at]
    last = np.minimum(np.arange(len(at)) + window - 1, len(at) - 1)
    cut_short = (np.arange(len(at)) + window > len(at)) | (own[last] != own)
    picked = (stop[at] == at + 1) | cut_short | (before[stop[at[last]]] - before[at] > SURE_WORDS)
    for first in range(-window + 1, 1):
        # Every window that holds a block decides whether the block is its smallest; the ends of a document cut windows short.
        least = hashes.copy()
        whole = np.ones(len(at), bool)
        for step in range(first, first + window):
            near = np.clip(np.arange(len(at)) + step, 0, max(len(at) - 1, 0))
            same = (near == np.arange(len(at)) + step) & (own[near] == own)
            whole &= same
            least = np.where(same, np.minimum(least, hashes[near]), least)
        picked |= (hashes == least) & whole
    out = np.zeros(len(lines), np.uint64)
    out[at[picked]] = hashes[picked]
    return out


def _line_table(docs: DataFrame, id_column: str, text_column: str, min_words: int, window: int) -> DataFrame:
    """Per document the hash and word count of each line, and the picked blocks."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            data, ends = column_bytes(piece.column("text"))
            # Lines are the stretches between line feeds, empty ones too, numbered as split() numbers them.
            feeds = np.flatnonzero(data == 10)
            starts = np.sort(np.concatenate((ends[:-1], feeds + 1)), kind="stable")
            stops = np.sort(np.concatenate((ends[1:], feeds)), kind="stable")
            cuts = np.append(0, np.cumsum(np.diff(np.searchsorted(feeds, ends)) + 1))
            doc = np.repeat(np.arange(piece.num_rows), np.diff(cuts))
            words = np.diff(np.searchsorted(spans_of(_NOT_BLANK[data], ends)[0], np.append(starts, len(data))))
            hashes = span_hashes(data, starts, stops)
            picked = picked_blocks(hashes, words, doc, min_words, window)
            at = np.flatnonzero(picked)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(at, cuts).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(picked[at].view(np.int64)), pa.array((at - cuts[doc[at]]).astype(np.int32))], ["hash", "line"]))
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                piece.column("doc"), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([words[a:b].astype(np.int32).tobytes() for a, b in spans], pa.binary()), lists],
                ["doc", "lines", "words", "blocks"])

    return docs.select(_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text")).mapInArrow(rows, _LINES)


def _extended(places: list[dict], lines: np.ndarray, words: np.ndarray, earlier: np.ndarray, min_words: int) -> list[dict]:
    """The runs around the given (line, earlier line) matches that have enough words."""
    runs, reach = [], {}
    for place in sorted(places, key=lambda x: x["line"]):
        at, first = place["line"], place["first_line"]
        if at < reach.get(at - first, 0):
            continue
        start = stop = at
        while start and start - (at - first) > 0 and lines[start - 1] == earlier[start - 1 - (at - first)]:
            start -= 1
        while stop < len(lines) and stop - (at - first) < len(earlier) and lines[stop] == earlier[stop - (at - first)]:
            stop += 1
        reach[at - first] = stop
        if words[start:stop].sum() >= min_words:
            runs.append({"start": start, "end": stop})
    return runs


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = MIN_WORDS, window: int = WINDOW) -> DataFrame:
    """Per document with repeated lines: ``doc`` (id and text hash) and its ``runs`` of line numbers."""
    table = stored(_line_table(docs, id_column, text_column, min_words, window).dropDuplicates(["doc"]))
    blocks = table.select("doc", F.inline("blocks"))
    place = F.struct("doc", "line")
    firsts = (blocks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where(F.col("first") != F.col("last")).select("hash", "first"))
    matches = (blocks.join(firsts, "hash").where(place != F.col("first"))
               .groupBy("doc", F.col("first.doc").alias("first_doc"))
               .agg(F.collect_list(F.struct("line", F.col("first.line").alias("first_line"))).alias("places")))
    earlier = table.select(F.col("doc").alias("first_doc"), F.col("lines").alias("first_lines"))
    both = matches.join(table.select("doc", "lines", "words"), "doc").join(earlier, "first_doc")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "first_lines"):
            runs = [_extended(row["places"], np.frombuffer(row["lines"], np.uint64), np.frombuffer(row["words"], np.int32),
                              np.frombuffer(row["first_lines"], np.uint64), min_words)
                    for row in batch.to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(runs, kind)], ["doc", "runs"])

    found = both.mapInArrow(rows, "doc struct<id: bigint, text: bigint>, runs array<struct<start: int, end: int>>")
    return (found.where(F.size("runs") > 0).groupBy("doc")
            .agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs")))


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       min_words: int = MIN_WORDS, window: int = WINDOW) -> DataFrame:
    """``docs`` with the repeated runs cut out of the text, and ``lines_removed``.

    A text that had nothing but repeated lines becomes empty. Null and empty texts stay as they
    are. A column already called ``lines_removed`` is replaced.
    """
    runs = repeated_runs(docs, id_column, text_column, min_words, window)
    docs = docs.drop("lines_removed")
    joined = docs.withColumn("_key", _key(id_column, text_column)).join(
        runs.select(F.col("doc").alias("_doc"), F.col("runs").alias("_runs")), F.col("_key").eqNullSafe(F.col("_doc")), "left")
    lines = F.split(F.col(text_column), "\n")
    kept = F.filter(lines, lambda _, at: ~F.exists("_runs", lambda run: (at >= run.start) & (at < run.end)))
    return (joined.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
            .withColumn("lines_removed", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
            .withColumn(text_column, F.when(F.col("_runs").isNull(), F.col(text_column)).otherwise(F.array_join("_kept", "\n")))
            .select(*docs.columns, "lines_removed"))
