"""Group documents whose word shingles are at least 80 % alike.

1. Texts with the same words collapse into one representative each.
2. Representatives get a DartMinHash signature of their shingles of five words. Slices of the
   signature are bucket keys, so that similar texts meet in some bucket.
3. Inside a bucket whole signatures are compared, one byte a coordinate. What may be similar is
   linked, with fewer links than texts, and linked texts over all buckets form candidate groups.
4. Each group's texts are sent to one task as hashed shingles, once, and compared exactly. A text
   that has found its class isn't compared again, so large groups of copies cost little more than
   their size. Links of a class lead to one of its texts.
5. Groups too large for one task are dealt over several. Where such parts end in different classes,
   some texts of each class visit all parts, and then all texts outside the group's largest class.
   In the end no two texts of a group are in different classes without having been compared.

Words are compared as in ``decontaminate``. Documents without words are classes of their own;
a text of fewer than five words has one shingle. Rows with the same id share a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlbook.llm.buffers import binary_array, column_bytes, distinct, expand, mix, run_hashes, text_pieces
from pnlbook.llm.dart_sketch import signatures
from pnlbook.llm.decontaminate import text_words
from pnlbook.llm.shared import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SIZE = 125
SLICE = 5
# Signatures of texts that are alike enough agree in fewer places than this by a chance of about 1 in 10^8.
_DEVIATIONS = 5.6
# Texts of larger buckets all become candidates of each other.
BUCKET_TEXTS = 20_000
# Words of a candidate group that one task compares.
PART_WORDS = 2_000_000
VISITORS = 64


def _shingles(column: pa.Array, width: int = SHINGLE_WORDS) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Per text its distinct shingles, a hash of all its words in order, and their number."""
    words, counts = text_words(column)
    runs = run_hashes(words, width)
    sets, whole = [], np.zeros(len(counts), np.int64)
    at = 0
    for k, count in enumerate(counts.tolist()):
        own = words[at:at + count]
        if count:
            sets.append(distinct(runs[at:at + count - width + 1] if count >= width else run_hashes(own, count)))
            whole[k] = int(mix(np.bitwise_xor.reduce(mix(own + np.arange(count, dtype=np.uint64) * np.uint64(width)), keepdims=True)).view(np.int64)[0])
        else:
            sets.append(words[:0])
        at += count
    return sets, whole, counts


def sketches(docs: DataFrame) -> DataFrame:
    """Per document with words: id, the hash and number of its words, its bucket keys, and a byte for each coordinate."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            sets, whole, counts = _shingles(piece.column("text"))
            elements = np.concatenate(sets)
            marks = signatures(elements, np.ones(len(elements)), np.append(0, np.cumsum([len(x) for x in sets])), SIZE)
            keys = np.arange(SIZE // SLICE, dtype=np.uint64)[None]
            for k in range(SLICE):
                keys = mix(keys ^ marks[:, k::SLICE])
            cuts = np.arange(len(marks) + 1)
            lists = pa.ListArray.from_arrays(pa.array((cuts * keys.shape[1]).astype(np.int32)), pa.array(keys.view(np.int64).ravel()))
            short = binary_array(mix(marks).astype(np.uint8).ravel(), cuts * SIZE)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(whole), pa.array(counts), lists, short],
                                             ["doc_id", "words", "n_words", "keys", "marks"]).filter(pa.array(counts > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, words long, n_words long, keys array<long>, marks binary")


def _groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The runs of rows with the same ``key``, each whole, from batches in order of it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for low, high in zip(cuts, cuts[1:]):
            if held and values[low] != last:
                yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(low, high - low))
            last = values[low]
    if held:
        yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _gathered(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def spread(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's class, if ``alike(one, others)`` tells which others are like one.

    Each member is compared with those only that have no class yet.
    """
    leader = np.arange(count)
    rest = np.arange(count)
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        waiting = [first]
        while waiting and len(rest):
            hit = alike(waiting.pop(), rest)
            leader[rest[hit]] = first
            waiting += rest[hit].tolist()
            rest = rest[~hit]
    return leader


class _Shingled:
    """The texts of one part of a group, each as the numbers of its shingles."""

    def __init__(self, shingles: pa.Array, least: float):
        data, ends = column_bytes(shingles)
        known, self.codes = np.unique(np.frombuffer(data.tobytes(), np.uint64), return_inverse=True)
        self.ends, self.sizes = ends // 8, np.diff(ends) // 8
        self.marked = np.zeros(len(known), bool)
        self.least = least

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.codes[self.ends[one]:self.ends[one + 1]]
        self.marked[own] = True
        sizes = self.sizes[others]
        found = self.marked[self.codes[expand(self.ends[others], sizes)]]
        self.marked[own] = False
        both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        return both >= self.least * (len(own) + sizes - both)


def _links(ids: np.ndarray, leader: np.ndarray) -> pa.RecordBatch:
    others = np.flatnonzero(leader != np.arange(len(leader)))
    return pa.RecordBatch.from_arrays([pa.array(ids[others]), pa.array(ids[leader[others]])], ["doc_id", "other"])


def _candidates(members: DataFrame, least: float) -> DataFrame:
    """Links between the texts of every bucket whose signatures agree well."""
    agreeing = SIZE * least - _DEVIATIONS * (SIZE * least * (1 - least)) ** 0.5

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _groups(batches, "key"):
            marks = column_bytes(bucket.column("marks"))[0].reshape(-1, SIZE)
            leader = spread(len(marks), lambda one, others: (marks[others] == marks[one]).sum(axis=1) >= agreeing)
            yield _links(bucket.column("doc_id").to_numpy(), leader)

    return _gathered(members, "key").mapInArrow(rows, "doc_id long, other long")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``shingles`` in place of the text: the distinct hashes, eight bytes each."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            sets = _shingles(piece.column("text"))[0]
            data = binary_array(np.concatenate(sets).view(np.uint8), np.append(0, np.cumsum([8 * len(x) for x in sets])))
            yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in ("doc_id", "group", "part", "parts")], data],
                                             ["doc_id", "group", "part", "parts", "shingles"]).filter(pa.array([len(x) > 0 for x in sets]))

    return docs.select("doc_id", "group", "part", "parts", "text").mapInArrow(
        rows, "doc_id long, group long, part int, parts int, shingles binary")


def _within_parts(sets: DataFrame, least: float) -> DataFrame:
    """Links from every text to the first of its class within its part of a group."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches, "place"):
            texts = _Shingled(part.column("shingles"), least)
            yield _links(part.column("doc_id").to_numpy(), spread(part.num_rows, texts.alike))

    placed = sets.select("doc_id", "shingles", F.xxhash64("group", "part").alias("place"))
    return _gathered(placed, "place").mapInArrow(rows, "doc_id long, other long")


def _between_parts(sets: DataFrame, named: DataFrame, visitors: int | None, least: float) -> DataFrame:
    """Links between the classes of groups in several parts.

    Texts outside a group's largest class visit all its parts: ``visitors`` of each class, or all.
    """
    members = sets.join(named, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    sizes = members.groupBy("group", "class_id").agg(F.count("*").alias("size"))
    main = sizes.groupBy("group").agg(F.max_by("class_id", "size").alias("main"), F.count("*").alias("classes")).where("classes > 1")
    members = members.join(main.drop("classes"), "group")
    chosen = members.where("class_id != main")
    if visitors:
        order = Window.partitionBy("class_id").orderBy(F.xxhash64("doc_id"))
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= visitors)
    chosen = chosen.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["doc_id", "class_id", "shingles", F.xxhash64("group", "part").alias("place")]
    both = members.select(*columns, F.lit(False).alias("visits")).union(chosen.select(*columns, F.lit(True)))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches, "place"):
            texts = _Shingled(part.column("shingles"), least)
            ids, classes = part.column("doc_id").to_numpy(), part.column("class_id").to_numpy().copy()
            visits = part.column("visits").to_numpy(zero_copy_only=False)
            found = []
            for one in np.flatnonzero(visits):
                others = np.flatnonzero(~visits & (classes != classes[one]))
                for other in others[texts.alike(one, others)] if len(others) else ():
                    if classes[other] != classes[one]:
                        found.append((ids[one], ids[other]))
                        classes[classes == classes[other]] = classes[one]
            own, other = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(other)], ["doc_id", "other"])

    return _gathered(both, "place").mapInArrow(rows, "doc_id long, other long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id is linked to, over any number of ``doc_id``, ``other`` links.

    Links are rewritten until they form stars: first everything around an id is linked with the
    smallest id there, for larger ids only, then likewise for smaller ones. Every round keeps
    at most as many links as before, and their number of rounds grows with the logarithm of
    the longest chain.
    """
    links = stored(links.select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("other"))
                   .where("doc_id != other").distinct())
    before = None
    while True:
        both = links.union(links.select("other", "doc_id"))
        least = both.groupBy("doc_id").agg(F.min("other").alias("low"))
        large = (both.join(least, "doc_id").where("other > doc_id")
                 .select(F.col("other").alias("doc_id"), F.least("low", "doc_id").alias("other")))
        large = large.where("doc_id != other").distinct()
        low = large.groupBy("doc_id").agg(F.min("other").alias("low"))
        small = (large.join(low, "doc_id").where("other != low").select(F.col("other").alias("doc_id"), F.col("low").alias("other"))
                 .union(low.select("doc_id", F.col("low").alias("other"))))
        links = stored(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("doc_id", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("doc_id", F.col("other").alias("class_id"))
        before = now


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``class_size`` for every row; a null id is a class of its own."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(sketches(texts).where("doc_id is not null"))
    same = found.groupBy("words", "n_words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    copies = stored(found.select("doc_id", "words", "n_words").join(same, ["words", "n_words"])
                    .where("doc_id != first").select("doc_id", F.col("first").alias("other")).distinct())
    once = found.join(copies.select("doc_id"), "doc_id", "left_anti")

    buckets = once.select("doc_id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "key"))
    large = members.where(F.col("size") > BUCKET_TEXTS).select("doc_id", F.col("smallest").alias("other"))
    small = members.where(F.col("size") <= BUCKET_TEXTS).select("doc_id", "key").join(once.select("doc_id", "marks"), "doc_id")
    grouped = components(_candidates(small, least).union(large))

    grouped = grouped.union(grouped.select("class_id", "class_id").distinct()).toDF("doc_id", "group")
    grouped = stored(grouped.join(found.select("doc_id", "n_words").dropDuplicates(["doc_id"]), "doc_id"))
    parts = grouped.groupBy("group").agg(F.ceil(F.sum("n_words") / PART_WORDS).cast("int").alias("parts"))
    placed = grouped.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("n_words")
    sets = _shingle_sets(texts.join(placed, "doc_id"))
    spread_out = not parts.where("parts > 1").isEmpty()
    sets = stored(sets) if spread_out else sets
    named = components(_within_parts(sets, least).union(copies))
    for visitors in (VISITORS, None) if spread_out else ():
        links = _between_parts(sets.where("parts > 1"), named, visitors, least)
        named = components(links.union(named.select("doc_id", F.col("class_id").alias("other"))))

    sizes = named.groupBy("class_id").agg((F.countDistinct("doc_id") + 1).alias("class_size"))
    members = named.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
    members = members.union(sizes.select(F.col("class_id").alias("doc_id"), "class_id", "class_size"))
    return texts.select("doc_id").join(members, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and all others.

    Rows of equal id and text count as one document. Rows that share an id, or have none, but
    differ in their text are documents of their own.
    """
    own_id = F.col("doc_id").cast("long")
    marked = docs.withColumn("_row", F.xxhash64(own_id, own_id.isNull(), "text", F.col("text").isNull()))
    rows = marked.select("_row", F.struct(own_id.isNull().alias("none"), own_id.alias("id"), "_row").alias("place"))
    grouped = classes(marked.select(F.col("_row").alias("doc_id"), "text")).where("class_size > 1")
    grouped = stored(rows.join(grouped.select(F.col("doc_id").alias("_row"), "class_id").distinct(), "_row"))
    firsts = grouped.groupBy("class_id").agg(F.min("place").alias("first"))
    copies = grouped.join(firsts, "class_id").where("place != first").select("_row").distinct()
    repeated = rows.groupBy("_row").count().where("count > 1").select("_row")
    notes = stored(copies.withColumn("_copy", F.lit(True)).union(repeated.join(copies, "_row", "left_anti").withColumn("_copy", F.lit(False))))
    once = marked.join(notes, "_row", "left_anti")
    return once.union(marked.join(notes.where("not _copy"), "_row", "left_semi").dropDuplicates(["_row"])).select(docs.columns)
