"""Find stretches in which a text repeats itself word for word, and keep their first round only.

A run has a smallest period q (words q apart are equal), fills at least four rounds and six words,
and no word beside it continues it. Runs come from a dictionary of basic factors: for every length
that is a power of two, each place in a text has the number of the factor that starts there, made
from the numbers of its two halves. Where a factor of length L comes again within L words, at the
same distance for neighbouring places, the occurrences form an arithmetic progression, and its step
is a period. L is the smallest power of two that holds the step, which has three consequences:

- a shorter period of the run would bring the factor back sooner, so the step is the smallest;
- the factors at the first and last such place reach exactly as far as the words agree, so the
  progression's two ends, extended by factor and step, are the run's;
- each run is proposed at one length only, so none comes twice.

Only factors that come again in their text go on to the next length, and ordinary prose has few.

Words are stretches without ASCII white space. A null or empty text has none. Every row is judged
by itself, whatever its id, and a text is never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.llm.buffers import binary_array, column_bytes, expand, spans_of, text_pieces

LEAST_WORDS = 6
LEAST_ROUNDS = 4
RUNS = "runs array<struct<start: long, length: long, period: long>>"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs, by start and then period.

    ``words`` holds the number of every word, text after text, with the n + 1 boundaries in ``ends``.
    """
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    stop = ends[1:][text]
    at = np.arange(len(words))
    names = text * (int(words.max(initial=0)) + 1) + words
    length, found = 1, []
    while len(at):
        order = np.argsort(names, kind="stable")
        places, sorted_names = at[order], names[order]
        same = sorted_names[1:] == sorted_names[:-1]
        step = np.zeros(len(at), np.int64)
        step[order[:-1]] = np.where(same, places[1:] - places[:-1], 0)

        steady = np.flatnonzero((step > length // 2) & (step <= length))
        breaks = (np.diff(at[steady]) != 1) | (np.diff(step[steady]) != 0)
        first = steady[np.concatenate(([True], breaks))] if len(steady) else steady
        last = steady[np.concatenate((breaks, [True]))] if len(steady) else steady
        found.append((at[first], at[last] - at[first] + length + step[first], step[first]))

        again = np.zeros(len(at), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        numbers = np.full(len(words), -1)
        numbers[places] = np.concatenate(([0], np.cumsum(~same)))
        numbers[at[~again]] = -1
        at = at[again]
        at = at[at + 2 * length <= stop[at]]
        at = at[numbers[at + length] >= 0]
        names = numbers[at] * len(words) + numbers[at + length]
        length *= 2
    if not found:
        return at, at, at
    starts, lengths, periods = (np.concatenate(x) for x in zip(*found))
    whole = lengths >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * periods)
    starts, lengths, periods = starts[whole], lengths[whole], periods[whole]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _kept_text(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, kept: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Per text its ``kept`` words, joined by one space."""
    sizes = np.where(kept, stops - starts + 1, 0)
    before = np.append(0, np.cumsum(sizes))
    out = np.append(data, np.uint8(32))[expand(starts[kept], sizes[kept])]
    out[before[1:][kept] - 1] = 32
    cuts = before[ends]
    # The space after a text's last word goes.
    filled = np.diff(cuts) > 0
    inside = np.ones(len(out), bool)
    inside[cuts[1:][filled] - 1] = False
    return binary_array(out[inside], cuts - np.append(0, np.cumsum(filled)), pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, its ``runs`` (first word's number from 0, words, period), and ``collapsed``.

    ``collapsed`` holds the words that no run contains after its first round, joined by one space.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            data, text_ends = column_bytes(piece.column("text"))
            space = _SPACE[data]
            starts, stops = spans_of(~space, text_ends)
            ends = np.searchsorted(starts, text_ends)
            letters = binary_array(data[~space], np.append(0, np.cumsum(stops - starts)))
            words = letters.dictionary_encode().indices.to_numpy().astype(np.int64)
            first, length, period = find_runs(words, ends)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            cuts = np.searchsorted(first, ends)
            own = first - np.repeat(ends[:-1], np.diff(cuts))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (own, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), runs),
                 _kept_text(data, starts, stops, kept, ends)], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, {RUNS}, collapsed string")
