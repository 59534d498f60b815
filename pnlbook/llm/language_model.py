"""Score documents with a hierarchical Pitman-Yor model of words.

The model is a family of Chinese restaurants. Every word has one, where the words that followed
it sit at tables; each table sends one customer to the parent restaurant that all of them share,
whose own parent is the uniform distribution over the vocabulary. A document starts in the
restaurant of the end token, so each token is a customer in exactly one restaurant, and a
word's count is the number of customers in its own.

1. Documents become blocks: the block's distinct words, and its tokens as numbers of words.
2. The pairs of successive words go to buckets by the first, merged beforehand per block, so a
   bucket holds whole restaurants. It samples how many tables each word has in each by Gibbs sweeps
   and averages over the later ones. While it samples, its own restaurants stand for all in the parent.
3. The tables' customers go to buckets by word, which seat them in the parent restaurant.
4. Buckets answer each block with the averages of its pairs and words, and blocks add up the
   logarithms of the averaged predictive probabilities per document.

Tokens are stretches without ASCII white space, with A-Z lower-cased, then one end per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlbook.llm.buffers import column_bytes, distinct, groups, lookup, mix, release_memory, span_hashes, spans_of, text_pieces
from pnlbook.llm.shared import stored

DISCOUNT = 0.8
STRENGTH = 1.0
SWEEPS, BURN_IN = 8, 3
BLOCK_BYTES = 24 << 20
_SHARES = 25
_EXACT = 100  # Up to so many customers a word's tables are drawn from their exact distribution.
_END = np.uint64(0x5EED0FE2D0C5)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def _packed(values: np.ndarray) -> bytes:
    """Compressed by byte planes, since most numbers are small."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _packed_shares(values: np.ndarray) -> bytes:
    """Tables averaged over five sweeps, and what a discount of 4/5 leaves, are whole 25ths, which take less room."""
    return _packed(np.rint(values * _SHARES).astype(np.uint64))


def _unpacked_shares(data: bytes) -> np.ndarray:
    return (_unpacked(data, np.uint64) / _SHARES).astype(np.float32)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the number of tokens of each text."""
    data, ends = column_bytes(column)
    data = _LOWER[data]
    starts, stops = spans_of(_NOT_SPACE[data], ends)
    counts = np.diff(np.searchsorted(starts, ends))
    words = np.full(len(starts) + len(counts), _END)
    words[np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)] = span_hashes(data, starts, stops)
    return words, counts + 1


def _blocks(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts: list = []
        size = 0

        def block() -> pa.RecordBatch:
            words, counts, held = (np.concatenate(x) for x in list(zip(*parts))[:3])
            known, cuts = groups(np.sort(words))
            frequent = np.argsort(-np.diff(cuts), kind="stable")
            rank = np.empty(len(known), np.uint32)
            rank[frequent] = np.arange(len(known), dtype=np.uint32)
            codes = rank[np.searchsorted(known, words)]
            doc_ids = pa.concat_arrays([p[3] for p in parts])
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                pa.array([_packed(held.astype(np.uint8))]), pa.array([_packed(counts.astype(np.uint32))]), pa.array([_packed(codes)]),
                pa.array([_packed(known[frequent])])],
                ["block", "doc_ids", "held", "counts", "codes", "words"])

        for piece in text_pieces(batches):
            parts.append((*tokens(piece.column("text")), piece.column("held_out").to_numpy(zero_copy_only=False), piece.column("doc_id")))
            size += piece.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                parts, size, number = [], 0, number + 1
        if parts:
            yield block()

    return docs.mapInArrow(rows, "block long, doc_ids array<long>, held binary, counts binary, codes binary, words binary")


def _bucket(words: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(words) % np.uint64(buckets)).astype(np.int64)


def _pairs(row: dict, bucket: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each token's pair in a block (the word before in the high half, the word in the low one), the distinct pairs,
    and the orders that put words and pairs into buckets by the word before; ``bucket`` has every word's."""
    codes = _unpacked(row["codes"], np.uint32).astype(np.uint64)
    before = np.append(codes[-1:], codes[:-1])  # Every document ends with an end token, so the next one starts after it.
    each = before << np.uint64(32) | codes
    pairs = distinct(each)
    return each, pairs, np.argsort(bucket, kind="stable"), np.argsort(bucket[pairs >> np.uint64(32)], kind="stable")


def _table_weights(limit: int, discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat c customers at t tables."""
    out = np.full((limit + 1, limit + 1), -np.inf)
    out[1, 1] = 0
    seats = np.arange(limit + 1)
    for c in range(1, limit):
        with np.errstate(divide="ignore", invalid="ignore"):
            join = out[c] + np.log(np.maximum(c - seats * discount, 0))
        out[c + 1, 1:] = np.logaddexp(out[c, :-1], join[1:])
    return out


def sample_tables(customers: np.ndarray, opening: np.ndarray, weights: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """How many tables each word's customers take, given the weight of opening one.

    Up to ``_EXACT`` customers the number comes from its exact conditional distribution. Of
    more, the rest arrive in groups of a thirty-second of those seated, and each opens a table
    with the chance that holds at its group's start.
    """
    out = np.minimum(customers, 1).astype(np.float64)
    order = np.argsort(customers, kind="stable")
    kinds, cuts = groups(np.minimum(customers[order], _EXACT))
    for c, low, high in zip(kinds.tolist(), cuts, cuts[1:]):
        if c < 2:
            continue
        for at in np.array_split(order[low:high], (high - low) * c // 4_000_000 + 1):
            odds = weights[c, 1:c + 1] + np.log(opening[at])[:, None] * np.arange(1, c + 1)
            odds = np.cumsum(np.exp(odds - odds.max(axis=1, keepdims=True)), axis=1)
            out[at] = 1 + (odds < random.random(len(at))[:, None] * odds[:, -1:]).sum(axis=1)
    at = np.flatnonzero(customers > _EXACT)
    seated = np.full(len(at), float(_EXACT))
    while len(at):
        group = np.minimum(np.maximum(seated // 32, 1), customers[at] - seated)
        chance = opening[at] / (opening[at] + seated - DISCOUNT * out[at])
        out[at] += random.binomial(group.astype(np.int64), np.minimum(chance, 1))
        seated += group
        at, seated = at[seated < customers[at]], seated[seated < customers[at]]
    return out


def _seat(context: np.ndarray, word: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """The average number of tables that each word has in each restaurant; ``context`` and ``word`` number both."""
    if not len(counts):
        return np.zeros(0)
    random = np.random.default_rng(seed)
    weights = _table_weights(_EXACT, DISCOUNT)
    n = int(word.max()) + 1
    tables, root_tables, sums = np.minimum(counts, 1).astype(np.float64), np.ones(n), np.zeros(len(counts))
    for sweep in range(SWEEPS):
        root = np.bincount(word, tables, n)
        opening = (STRENGTH + DISCOUNT * root_tables.sum()) / (n + 1)
        root_tables = sample_tables(root.astype(np.int64), np.full(n, opening), weights, random)
        opening = (STRENGTH + DISCOUNT * root_tables.sum()) / (n + 1)
        chance = (root - DISCOUNT * root_tables + opening) / (STRENGTH + root.sum())
        tables = sample_tables(counts, (STRENGTH + DISCOUNT * np.bincount(context, tables)[context]) * chance[word], weights, random)
        if sweep >= BURN_IN:
            sums += tables
    return sums / (SWEEPS - BURN_IN)


_ROWS = "bucket long, block long, part string, data array<binary>"


def _row_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.binary()))
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["bucket", "block", "part", "data"])


def _single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Each row on its own, since a block takes many times its packed size in memory."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]
    release_memory()


def _restaurants(blocks: DataFrame, buckets: int) -> DataFrame:
    """Seat every word's followers.

    Part ``pairs`` answers a block: its pairs' customers less their discounts, and its words' customers and tables. Part
    ``places`` says which of the bucket's words (part ``words``) the block has. Part ``sent`` are customers for the parent.
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            words = _unpacked(row["words"], np.uint64)
            bucket = _bucket(words, buckets)
            each, pairs, by_word, by_pair = _pairs(row, bucket)
            train = np.repeat(_unpacked(row["held"], np.uint8) == 0, _unpacked(row["counts"], np.uint32))
            counts = np.bincount(np.searchsorted(pairs, each[train]), minlength=len(pairs)).astype(np.uint32)
            del each, train
            kinds, cuts = groups(bucket[by_word])
            pair_cuts = np.searchsorted(bucket[pairs[by_pair] >> np.uint64(32)], np.append(kinds, buckets))
            for k, a, b, c, d in zip(kinds.tolist(), cuts, cuts[1:], pair_cuts, pair_cuts[1:]):
                own, part = by_word[a:b], pairs[by_pair[c:d]]
                after = part & np.uint64(0xFFFFFFFF)
                followers = distinct(after)
                sizes = np.diff(np.searchsorted(part >> np.uint64(32), np.append(own, len(words)).astype(np.uint64)))
                data = [words[own], sizes.astype(np.uint32), words[followers], np.searchsorted(followers, after).astype(np.uint32),
                        counts[by_pair[c:d]]]
                yield _row_table([(k, row["block"], "asked", [_packed(x) for x in data])]).to_batches()[0]

    def seat(table: pa.Table) -> pa.Table:
        number = table.column("bucket")[0].as_py()
        kinds = (np.uint64, np.uint32, np.uint64, np.uint32, np.uint32)
        asked = [[_unpacked(x, kind) for x, kind in zip(data, kinds)] for data in table.column("data").to_pylist()]
        names, followers = (distinct(np.concatenate([x[k] for x in asked])) for k in (0, 2))
        places = [np.searchsorted(names, x[0]) for x in asked]
        keys = [np.repeat(at, x[1]).astype(np.uint64) << np.uint64(32) | np.searchsorted(followers, x[2])[x[3]].astype(np.uint64)
                for at, x in zip(places, asked)]
        train = np.concatenate([x[4] for x in asked])
        every = np.concatenate(keys)[train > 0]
        pairs = distinct(every)
        counts = np.bincount(np.searchsorted(pairs, every), train[train > 0], len(pairs)).astype(np.int64)
        context, word = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        del asked, every, train
        tables = _seat(context, word, counts, number)
        customers, own_tables = np.bincount(context, counts, len(names)), np.bincount(context, tables, len(names))
        own = np.append(counts - DISCOUNT * tables, 0).astype(np.float32)
        rows = [(number, None, "words", [_packed(names), _packed(customers.astype(np.uint64))])]
        for block, at, key in zip(table.column("block").to_pylist(), places, keys):
            rows.append((number, block, "places", [_packed(at.astype(np.uint32))]))
            rows.append((number, block, "pairs", [_packed_shares(own[lookup(pairs, key)]), _packed(customers[at].astype(np.uint64)),
                                                  _packed_shares(own_tables[at])]))
        sent = np.bincount(word, tables, len(followers)).astype(np.float32)
        followers, sent = followers[sent > 0], sent[sent > 0]
        target = _bucket(followers, buckets)
        order = np.argsort(target, kind="stable")
        targets, cuts = groups(target[order])
        rows += [(k, None, "sent", [_packed(followers[order[a:b]]), _packed_shares(sent[order[a:b]])]) for k, a, b in zip(targets.tolist(), cuts, cuts[1:])]
        del keys, pairs, context, word, counts, tables, own
        release_memory()
        return _row_table(rows)

    return blocks.select("block", "held", "counts", "codes", "words").mapInArrow(ask, _ROWS).groupBy("bucket").applyInArrow(seat, _ROWS)


def _parent(restaurants: DataFrame, buckets: int) -> DataFrame:
    """Seat the customers that tables sent to the parent. Part ``parent`` answers a block, part ``totals`` is to be added up."""

    def seat(table: pa.Table) -> pa.Table:
        number = table.column("bucket")[0].as_py()
        rows = table.to_pylist()
        names, count = next((_unpacked(r["data"][0], np.uint64), _unpacked(r["data"][1], np.uint64)) for r in rows if r["part"] == "words")
        customers = np.zeros(len(names))
        for r in rows:
            if r["part"] == "sent":
                customers[np.searchsorted(names, _unpacked(r["data"][0], np.uint64))] += _unpacked_shares(r["data"][1])
        random, weights = np.random.default_rng(number), _table_weights(_EXACT, DISCOUNT)
        seated, known = np.ceil(customers).astype(np.int64), max(int((count > 0).sum()), 1)
        tables, sums = np.minimum(seated, 1).astype(np.float64), np.zeros(len(names))
        for sweep in range(SWEEPS):
            # Words are dealt by hash, so the bucket's tables times the number of buckets stand for all.
            opening = (STRENGTH + DISCOUNT * buckets * tables.sum()) / (buckets * known + 1)
            tables = sample_tables(seated, np.full(len(names), opening), weights, random)
            sums += tables if sweep >= BURN_IN else 0
        tables = sums / (SWEEPS - BURN_IN)
        own = np.maximum(customers - DISCOUNT * tables, 0).astype(np.float32)
        totals = (count.sum(), (count > 0).sum(), own.sum(dtype=np.float64), tables.sum())
        return _row_table([(number, None, "totals", [str(float(x)).encode() for x in totals])] + [
            (number, r["block"], "parent", [_packed_shares(own[_unpacked(r["data"][0], np.uint32)])]) for r in rows if r["part"] == "places"])

    return restaurants.where("part != 'pairs'").groupBy("bucket").applyInArrow(seat, _ROWS)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """The model's and a unigram baseline's log10 probability of every document.

    Documents where ``held_out`` holds aren't learnt from. Per row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens of words seen in training), ``train_tokens``,
    ``base_score`` (counts with a half added) and ``score``. A null text is empty: it has an end
    only. Repeated rows are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    blocks = stored(_blocks(docs))
    buckets = max(2, blocks.count())
    restaurants = stored(_restaurants(blocks, buckets))
    parent = stored(_parent(restaurants, buckets))
    numbers = [F.sum(F.col("data")[k].cast("string").cast("double")) for k in range(4)]
    everything, vocabulary, customers, root_tables = (x or 0.0 for x in parent.where("part = 'totals'").agg(*numbers).first())

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [_packed(_bucket(_unpacked(words.as_py(), np.uint64), buckets).astype(np.uint32)) for words in batch.column("words")]
            yield batch.set_column(batch.schema.get_field_index("words"), "word_buckets", pa.array(numbers, pa.binary()))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            each, pairs, by_word, by_pair = _pairs(row, _unpacked(row["word_buckets"], np.uint32))
            parts = sorted(row["parts"], key=lambda x: x["bucket"])

            def answered(part: str, k: int, order: np.ndarray, unpacked: Callable[[bytes], np.ndarray] = _unpacked_shares) -> np.ndarray:
                out = np.empty(len(order))
                out[order] = np.concatenate([unpacked(x["data"][k]) for x in parts if x["part"] == part])
                return out

            own, count = answered("pairs", 0, by_pair), answered("pairs", 1, by_word, lambda data: _unpacked(data, np.uint64))
            tables, root = answered("pairs", 2, by_word), answered("parent", 0, by_word)
            opened = STRENGTH + DISCOUNT * root_tables
            shared = (root + opened / (vocabulary + 1)) / (customers + opened)
            before, word = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
            chance = np.log10((own + (STRENGTH + DISCOUNT * tables[before]) * shared[word]) / (STRENGTH + count[before]))
            base = np.log10((count + 0.5) / (everything + 0.5 * (vocabulary + 1)))
            codes, counts = (each & np.uint64(0xFFFFFFFF)).astype(np.int64), _unpacked(row["counts"], np.uint32).astype(np.int64)
            first = np.cumsum(counts) - counts
            known, base, score = (np.add.reduceat(x, first) for x in (
                (count > 0).astype(np.int64)[codes], base[codes], chance[np.searchsorted(pairs, each)]))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(_unpacked(row["held"], np.uint8).astype(bool)), pa.array(counts), pa.array(known),
                pa.array(np.full(len(counts), int(everything))), pa.array(base), pa.array(score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = restaurants.where("part = 'pairs'").union(parent.where("part = 'parent'"))
    parts = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "part", "data")).alias("parts"))
    # Only the words' buckets are needed from here on, and take far less of the shuffle than their hashes.
    texts = blocks.mapInArrow(dealt, blocks.drop("words").schema.add("word_buckets", "binary"))
    return texts.join(parts, "block").mapInArrow(
        rows, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
