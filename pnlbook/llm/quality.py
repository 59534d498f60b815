"""Grade documents with an ordinal regression on hashed text features.

One weight per hashed feature and one rising threshold between neighbouring grades: the
chance of at least grade g is the logistic function of the document's score less the g-th
threshold. The model is fitted on a bounded sample of rated documents and then applied to
all documents where they lie.

A document's features say which words and word stems it has, which runs of two or more punctuation signs
(or single signs other than sentence punctuation), and how often a word repeats the one
before it. Presence counts, not frequency, so one telling word weighs as much in a long text
as in a short one; an L1 penalty leaves weights only where the ratings support them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlbook.llm.buffers import column_bytes, distinct, mix, span_hashes, spans_of, text_pieces

FEATURE_BITS = 20
SAMPLE_ROWS = 12_000
# Grades: 0 badly written, 1 well written but abusive, 2 good.
TOP_GRADE = 2
# Stems make six features of a long word, so texts are taken in small pieces.
PIECE_BYTES = 1 << 19
# Shares of words that equal the word before them; each one passed is a feature.
REPEAT_SHARES = (0.02, 0.1, 0.3)
# Longer words also count by their first bytes, so that all forms of a stem share a weight.
STEM_BYTES = (4, 5, 6, 7, 8)

_KIND = np.zeros(256, np.uint8)  # 0 white space, 1 word, 2 sign
_KIND[33:127] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN_SIGNS = np.isin(np.arange(256), list(b".,;:!?'\"()-"))


class OrdinalModel(NamedTuple):
    """Non-zero weights by sorted feature number, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The chance of at least grade 1, 2, ... for every score, one row each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a column of text, sorted by row."""
    data, ends = column_bytes(column)
    data = _LOWER[data]
    kind = _KIND[data]
    starts, stops = spans_of(kind == 1, ends)
    stems = [np.flatnonzero(stops - starts > size) for size in STEM_BYTES]
    heads = np.concatenate([starts, *(starts[x] for x in stems)])
    tails = np.concatenate([stops, *(starts[x] + size for x, size in zip(stems, STEM_BYTES))])
    pieces = span_hashes(data, heads, tails)
    words, rows = pieces[:len(starts)], np.searchsorted(ends, starts, side="right") - 1
    piece_rows = np.concatenate([rows, *(rows[x] for x in stems)])
    sign_starts, sign_stops = spans_of(kind == 2, ends)
    telling = (sign_stops - sign_starts > 1) | ~_PLAIN_SIGNS[data[sign_starts]]
    sign_starts, sign_stops = sign_starts[telling], sign_stops[telling]
    signs = span_hashes(data, sign_starts, sign_stops)
    sign_rows = np.searchsorted(ends, sign_starts, side="right") - 1
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    share = np.bincount(rows, repeats, len(column)) / np.maximum(np.bincount(rows, minlength=len(column)), 1)
    repeat_rows = [np.flatnonzero(share >= limit) for limit in REPEAT_SHARES]
    repeat_kinds = [np.full(len(x), k, np.uint64) for k, x in enumerate(repeat_rows)]
    features = np.concatenate((pieces, signs, mix(np.concatenate(repeat_kinds)))) >> np.uint64(64 - FEATURE_BITS)
    pairs = distinct(np.concatenate((piece_rows, sign_rows, *repeat_rows)) << FEATURE_BITS | features.astype(np.int64))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit(features: list[np.ndarray], grades: np.ndarray, top: int = TOP_GRADE, passes: int = 6, rate: float = 0.5,
        l1: float = 2.0, l2: float = 1.0, evidence_scale: float = 4.8, seed: int = 7) -> OrdinalModel:
    """Weights and thresholds by proximal gradient steps, one document at a time (FTRL).

    ``grades`` are whole numbers from 0 to ``top``, which need not all occur. Only features whose
    link with the grades is beyond chance take part: their texts' grades must differ from the
    grades of all texts by a likelihood ratio statistic of at least ``evidence_scale`` times the
    fourth root of the number of texts (50 for 12,000), as few texts can't give much evidence.
    """
    least_evidence = evidence_scale * len(grades) ** 0.25
    having = np.zeros((top + 1, 1 << FEATURE_BITS), np.int32)
    for own, grade in zip(features, grades.tolist()):
        having[grade, own] += 1
    expected = having.sum(axis=0) * np.bincount(grades, minlength=len(having))[:, None] / max(len(grades), 1)
    evidence = 2 * (having * np.log(np.maximum(having, 1) / np.maximum(expected, 1e-9))).sum(axis=0)
    del having, expected
    features = [x[evidence[x] >= least_evidence] for x in features]
    pull, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    share = np.array([(grades < g).mean() if len(grades) else 0.25 for g in range(1, top + 1)]).clip(0.01, 0.99)
    thresholds = np.log(share / (1 - share)) + np.arange(top) * 0.1
    order = np.random.default_rng(seed)

    def weights(at):
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2))

    step = 0
    for _ in range(passes):
        for k in order.permutation(len(features)).tolist():
            at, grade, step = features[k], int(grades[k]), step + 1
            w = weights(at)
            below = 1 / (1 + np.exp(np.clip(w.sum() - thresholds, -30, 30)))  # Chance of a lower grade than 1, 2, ...
            high = below[grade] if grade < top else 1.0
            low = below[grade - 1] if grade else 0.0
            chance = max(high - low, 1e-3)
            slope = 1 - high - low
            grown = np.sqrt(squares[at] + slope * slope)
            pull[at] += slope - (grown - np.sqrt(squares[at])) / rate * w
            squares[at] += slope * slope
            pace = 1 / np.sqrt(step + 100)
            if grade < top:
                thresholds[grade] += pace * min(high * (1 - high) / chance, 1)
            if grade:
                thresholds[grade - 1] -= pace * min(low * (1 - low) / chance, 1)
            thresholds = np.sort(thresholds)
    every = np.arange(1 << FEATURE_BITS)
    w = weights(every)
    return OrdinalModel(every[w != 0], w[w != 0], thresholds)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, grade: Column, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``sample_rows`` rated documents, picked by a hash of their id.

    ``ratings`` has ``doc_id`` and whatever ``grade`` reads; rows with a null grade or id are
    left out, and of several ratings or texts with one id one counts, so that the sample keeps its
    bound. Only the sample's feature numbers go to the driver. Without any rated document nothing
    speaks against any, and all get the same, good chances.
    """
    rated = (ratings.select(F.col("doc_id").alias("rated_id"), grade.cast("int").alias("grade")).dropna()
             .groupBy("rated_id").agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64("rated_id"), "rated_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(rated), F.col("doc_id") == F.col("rated_id"))
              .select("doc_id", "text", "grade"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, piece_bytes=PIECE_BYTES):
            at, features = text_features(piece.column("text"))
            ends = np.searchsorted(at, np.arange(piece.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("grade"), lists], ["doc_id", "grade", "features"])

    schema = T.StructType([sample.schema["doc_id"], sample.schema["grade"],
                           T.StructField("features", T.ArrayType(T.IntegerType()))])
    graded = sample.mapInArrow(rows, schema).groupBy("doc_id").agg(F.min(F.struct("grade", "features")).alias("one"))
    found = graded.select("doc_id", "one.*").toArrow().combine_chunks()
    grades, ids = (found.column(c).to_numpy() for c in ("grade", "doc_id"))
    lists = found.column("features").combine_chunks()
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    order = np.lexsort((grades, ids))  # The fit must not depend on the order in which tasks end.
    return fit([values[ends[k]:ends[k + 1]] for k in order.tolist()], grades[order])


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_chances``, the chances of at least grade 1, 2, ...

    Columns of these names are replaced. A null or empty text has no features and gets the
    chances of an average document.
    """
    docs = docs.drop("expected_grade", "tail_chances")
    schema = T.StructType([*docs.schema.fields, T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("tail_chances", T.ArrayType(T.DoubleType()))])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        for piece in text_pieces(batches, piece_bytes=PIECE_BYTES):
            at, features = text_features(piece.column("text"))
            tails = model.tails(np.bincount(at, weights[features], piece.num_rows))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64()))],
                [*piece.schema.names, "expected_grade", "tail_chances"])

    return docs.mapInArrow(rows, schema)


def text_grade() -> Column:
    """Grades from the labels ``quality`` and ``toxic``, up to ``TOP_GRADE``."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)


def good_documents(docs: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """The documents whose chance of ``TOP_GRADE`` is at least ``least_chance``; all, if none are rated."""
    graded = grade_documents(docs, fit_on_ratings(docs, labels, text_grade()))
    return graded.where(F.element_at("tail_chances", -1) >= least_chance).select(docs.columns)
