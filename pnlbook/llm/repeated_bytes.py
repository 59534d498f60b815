"""Remove every byte that lies in a long string which stands anywhere else in the corpus too.

All strings of ``LENGTH`` bytes are judged without listing them:

1. A string's anchor is the stretch of ``ANCHOR`` bytes in it with the smallest hash, so equal
   strings have equal anchors. Successive strings with one anchor form a span. Spans whose
   anchor stands only once in the corpus hold nothing repeated and are dropped.
2. A span whose whole text occurs again is repeated throughout.
3. Other spans may share some strings with spans of the same anchor. One copy of every distinct
   text is fetched and cut in two, by the bytes left and right of the anchor that its strings
   must contain, which splits anchors with many different surroundings. Pieces that may match
   are put together in blocks of bounded size, whose suffixes are sorted; neighbours in that
   order with a common prefix of ``LENGTH`` bytes are repeated strings.
4. Pieces of one kind too many for a block are compared by the hashes of their strings instead.

Documents are told apart by id and text. A row repeated as a whole counts as another place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlbook.llm.buffers import PIECE_BYTES, column_bytes, expand, groups, release_memory, span_hashes, text_pieces
from pnlbook.llm.shared import stored
from pnlbook.llm.suffix_sort import repeated_starts

LENGTH = 400
ANCHOR = 100
BLOCK_PIECES = 10_000
LARGEST_KIND = 20_000
_DOC = "doc struct<id: bigint, text: bigint>"
_RUNS = f"{_DOC}, runs array<struct<start: int, end: int>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _key(docs: DataFrame) -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"))


def anchors(data: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """For every string of ``length`` bytes the position of its anchor."""
    n = len(data) - anchor + 1
    window = length - anchor + 1
    if n < window:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    bits = np.uint64(max(int(n).bit_length(), 1))
    least = span_hashes(data, at, at + anchor) >> bits << bits | at.astype(np.uint64)
    size = 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n - window + 1], least[window - size:window - size + n - window + 1])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _spans(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """The spans: anchor hash, hash of the span's text, document, byte range, anchor position."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, piece_bytes=1 << 20):
            data, ends = column_bytes(piece.column("text"))
            at = anchors(data, length, anchor)
            doc = np.repeat(np.arange(piece.num_rows), np.diff(ends))[:len(at)]
            valid = np.arange(len(at)) + length <= ends[doc + 1]
            begins = valid.copy()
            begins[1:] &= ~valid[:-1] | (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
            starts = np.flatnonzero(begins)
            if not len(starts):
                continue
            last = valid.copy()
            last[:-1] &= ~valid[1:] | begins[1:]
            stops = np.flatnonzero(last) + length
            place, owner = at[starts], doc[starts]
            text = span_hashes(data, starts, stops) ^ span_hashes(data, starts, place)
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hashes(data, place, place + anchor).view(np.int64)), pa.array(text.view(np.int64)),
                piece.column("doc").take(pa.array(owner)), *(pa.array((x - ends[owner]).astype(np.int32)) for x in (starts, stops, place))],
                ["anchor", "content", "doc", "start", "stop", "at"])

    return docs.mapInArrow(rows, f"anchor long, content long, {_DOC}, start int, stop int, at int")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` compressed, as shuffles write it to disk, and ``_size``, its bytes."""
    columns = docs.columns

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            texts = piece.column("text")
            packed = [pa.compress(text.as_buffer(), "zstd", asbytes=True) if text.is_valid else None for text in texts]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(packed, pa.binary()) if c == "text" else piece.column(c) for c in columns), sizes], [*columns, "_size"])

    kinds = [f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(rows, ", ".join([*kinds, "_size long"]))


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed rows with their texts, in batches of about ``PIECE_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = batch.column("_size").to_numpy()
        _, cuts = groups((np.cumsum(sizes) - sizes) // PIECE_BYTES)
        for low, high in zip(cuts.tolist(), cuts[1:].tolist()):
            piece = batch.slice(low, high - low)
            texts = [pa.decompress(text.as_buffer(), size, "zstd", asbytes=True) if text.is_valid else None
                     for text, size in zip(piece.column("text"), sizes[low:high].tolist())]
            yield piece.set_column(piece.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).view(pa.string()))
    release_memory()


def _pieces(docs: DataFrame, wanted: DataFrame, length: int, anchor: int) -> DataFrame:
    """The texts of the wanted spans, each cut in at most two; pieces of one kind may share strings."""
    side = (length - anchor) // 2
    places = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "stop", "at", "single")).alias("places"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _unpacked(batches):
            data, ends = column_bytes(piece.column("text"))
            lists = piece.column("places")
            fields = lists.flatten()
            owner = np.repeat(np.arange(piece.num_rows), lists.value_lengths().to_numpy())
            start, stop, at = (fields.field(k).to_numpy() + ends[owner] for k in (0, 1, 2))
            single = fields.field(3).to_numpy(zero_copy_only=False)
            last = stop - length
            # A string has at least ``side`` bytes right of its anchor if it starts at ``split`` or later, else left of it.
            split = np.maximum(at - side, start)
            right, left = split <= last, start < split
            kinds = np.concatenate((span_hashes(data, at[right], at[right] + anchor + side),
                                    span_hashes(data, at[left] - side, at[left] + anchor)))
            begin = np.concatenate((split[right], start[left]))
            end = np.concatenate((stop[right], np.minimum(last[left] + 1, split[left]) + length - 1))
            owners = np.concatenate((owner[right], owner[left]))
            whole = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(kinds.view(np.int64)), piece.column("doc").take(pa.array(owners)),
                pa.array((begin - ends[owners]).astype(np.int32)), pa.array(np.concatenate((single[right], single[left]))),
                pa.array([whole[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                ["kind", "doc", "start", "single", "bytes"])

    return (_packed(docs).join(places, "doc").select("doc", "text", "_size", "places")
            .mapInArrow(rows, f"kind long, {_DOC}, start int, single boolean, bytes binary"))


def _runs_of(table: pa.Table, repeated: np.ndarray, ends: np.ndarray, length: int) -> pa.Table:
    """The byte runs that the repeated strings cover, for each piece that needs them."""
    at = np.flatnonzero(repeated)
    owner = np.searchsorted(ends, at, side="right") - 1
    first = np.append(True, (at[1:] > at[:-1] + length) | (owner[1:] != owner[:-1])) if len(at) else np.zeros(0, bool)
    begin, row = at[first], owner[first]
    stop = at[np.append(np.flatnonzero(first)[1:], len(at)) - 1] + length if len(at) else at
    wanted = table.column("single").to_numpy()[row]
    begin, stop, row = begin[wanted], stop[wanted], row[wanted]
    shift = table.column("start").to_numpy()[row] - ends[row]
    runs = pa.StructArray.from_arrays([pa.array((x + shift).astype(np.int32)) for x in (begin, stop)], ["start", "end"])
    return pa.table([table.column("doc").take(pa.array(row)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32)), runs)], ["doc", "runs"])


def _shared_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The byte runs that pieces share with others of their kind."""
    kinds = pieces.groupBy("kind").agg(F.count("*").alias("n")).where("n > 1")
    pieces = stored(pieces.join(kinds, "kind"))
    blocks = max(1, pieces.count() // BLOCK_PIECES)

    def sort_block(table: pa.Table) -> pa.Table:
        data, ends = column_bytes(table.column("bytes"))
        starts = np.zeros(len(data), bool)
        starts[expand(ends[:-1], np.diff(ends) - length + 1)] = True
        return _runs_of(table, repeated_starts(data, starts, length), ends, length)

    sorted_runs = (pieces.where(F.col("n") <= LARGEST_KIND).withColumn("block", F.pmod(F.xxhash64("kind"), F.lit(blocks)))
                   .groupBy("block").applyInArrow(sort_block, _RUNS))

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "bytes", 1 << 20):
            data, ends = column_bytes(piece.column("bytes"))
            counts = np.diff(ends) - length + 1
            at, owner = expand(ends[:-1], counts), np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hashes(data, at, at + length).view(np.int64)), piece.column("doc").take(pa.array(owner)),
                pa.array((at - ends[owner] + piece.column("start").to_numpy()[owner]).astype(np.int32)),
                piece.column("single").take(pa.array(owner))], ["hash", "doc", "start", "single"])

    large = pieces.where(F.col("n") > LARGEST_KIND)
    if large.isEmpty():
        return sorted_runs
    hashed = large.mapInArrow(strings, f"hash long, {_DOC}, start int, single boolean")
    again = hashed.groupBy("hash").count().where("count > 1").select("hash")
    hashed_runs = (hashed.where("single").join(again, "hash").groupBy("doc")
                   .agg(F.collect_list(F.struct("start", (F.col("start") + length).alias("end"))).alias("runs")))
    return sorted_runs.union(hashed_runs)


def repeated_runs(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Per document (``doc``: id and text hash) byte ``runs`` covered by repeated strings; they may overlap."""
    docs = docs.select(_key(docs).alias("doc"), "text").where(F.octet_length("text") >= length)
    spans = _spans(docs, length, anchor)
    again = spans.groupBy("anchor").count().where("count > 1").select("anchor")
    spans = stored(spans.join(again, "anchor"))
    contents = (spans.groupBy("anchor", "content")
                .agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "stop", "at")).alias("place")))
    several = contents.groupBy("anchor").agg(F.count("*").alias("texts"), F.min("n").alias("fewest")).where("texts > 1 and fewest = 1")
    wanted = (contents.join(several.select("anchor"), "anchor")
              .select("place.*", (F.col("n") == 1).alias("single")))
    whole = spans.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.groupBy("doc").agg(F.collect_list(F.struct("start", F.col("stop").alias("end"))).alias("runs"))
    return whole.union(_shared_strings(_pieces(docs, wanted, length, anchor), length))


def remove_repeated(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Needs ``doc_id`` and ``text``. ``n_spans`` counts the removed runs. A null text is empty.
    Columns of the added names are replaced.
    """
    runs = repeated_runs(docs, length, anchor).groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    added = "kept binary, n_bytes long, n_removed long, n_spans long"
    names = [part.split()[0] for part in added.split(", ")]
    docs = docs.drop(*names)
    columns = docs.columns
    joined = _packed(docs.withColumn("_doc", _key(docs))).join(
        runs.select(F.col("doc").alias("_found"), F.col("runs").alias("_runs")), F.col("_doc").eqNullSafe(F.col("_found")), "left")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _unpacked(batches):
            data, ends = column_bytes(piece.column("text"))
            lists = piece.column("_runs")
            fields = lists.flatten()
            owner = np.repeat(np.arange(piece.num_rows), lists.value_lengths().fill_null(0).to_numpy())
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, fields.field(0).to_numpy() + ends[owner], 1)
            np.add.at(change, fields.field(1).to_numpy() + ends[owner], -1)
            gone = np.cumsum(change)[:-1] > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            text_starts = ends[:-1][np.diff(ends) > 0]
            first[text_starts] = gone[text_starts]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[ends]) for x in (gone, first))
            kept_ends = np.append(0, np.cumsum(np.diff(ends) - removed))
            kept = pa.array([x.tobytes() for x in np.split(data[~gone], kept_ends[1:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in columns), kept, pa.array(np.diff(ends)), pa.array(removed), pa.array(spans)],
                [*columns, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), added])
    return joined.select(*columns, "_size", "_runs").mapInArrow(rows, schema)
