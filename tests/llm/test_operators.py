"""Each operator against a brute-force version or an exact round trip, on small rows with odd ones.

All texts, pages and addresses here are made up for the tests.
"""

import base64
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from pnlbook.llm import (byte_pairs, decontaminate, language_model, line_runs, main_text, near_duplicates, quality,
                         repeated_bytes, url_rules, vector_search)
from pnlbook.llm.dart_sketch import signatures
from pnlbook.llm.suffix_sort import repeated_starts, suffix_order

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau über ñandú 42".split()
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def documents(spark, texts, first=0):
    """With extra columns whose names the operators use themselves."""
    rows = [(first + k, text, "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, block int").repartition(3)


def test_contamination_finds_exact_and_near_phrases(spark):
    item = prose(1, 30)
    shouted = re.sub("[a-z]", lambda letter: letter[0].upper(), item)  # Only ASCII letters are compared without case.
    docs = documents(spark, [f"start {shouted} end", prose(2, 400) + " " + " ".join(item.split()[:13]), prose(3, 50), None, "", " ".join(item.split()[:12])])
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (None, prose(3, 50))], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {0: (32, 30, ["7"], True), 1: (413, 13, ["7"], False), 2: (50, 50, [], True), 3: (0, 0, [], False),
                   4: (0, 0, [], False), 5: (12, 0, [], False)}
    blocks = decontaminate.phrase_matches(decontaminate.build_index(docs), items, block_words=40)
    assert {r.doc_id: r.n_hit for r in blocks.withColumn("n_hit", decontaminate.covered("spans")).collect()} == {k: v[1] for k, v in got.items()}
    loose = documents(spark, ["one big two three", "three two one", "one two"])
    near = decontaminate.proximity_matches(decontaminate.build_index(loose), spark.createDataFrame([(1, "one two three")], "item_id int, text string"), 1)
    assert {r.doc_id for r in near.collect() if r.spans} == {0}
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
    assert decontaminate.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {1, 3, 4, 5}
    unnamed = spark.createDataFrame([(None, item), (None, "clean"), (4, item), (4, "clean"), (4, None)], "doc_id long, text string")
    assert Counter(map(tuple, decontaminate.drop_contaminated(unnamed, items).collect())) == Counter([(None, "clean"), (4, "clean"), (4, None)])


LONG_PARTS = "".join(f"<p>{prose(70 + k, 60)}</p>" for k in range(4))


@pytest.mark.parametrize("page", [
    "<article><h1>Short title</h1><div>{long}</div></article>",
    "<article><h1>Short title</h1><div><div>{long}</div></div><p>Brief note.</p></article>",
    "<div><div class=x><article><header><h1>Short title</h1></header><section><h2>One</h2>{long}</section>"
    "<section><h2>Two</h2><p>Brief note.</p></section></article></div><div><a href=x>More</a> <a href=y>stories</a></div></div>",
    "<main><h1>Short title</h1>Brief note.<div>{long}</div></main>",
    "<div><h1>Short title</h1><p>Brief note.</p><div><div>{long}</div></div></div>",
])
def test_short_parts_of_an_article_stay(spark, page):
    source = f"<body><nav>Menu</nav>{page.format(long=LONG_PARTS)}<footer>Imprint</footer></body>"
    want = " ".join(re.sub("<[^>]*>", " ", re.sub("<div><a.*?</div>", "", page.format(long=LONG_PARTS))).split())
    pages = spark.createDataFrame([(1, source, 5), (1, source, 6), (None, None, 7), (2, "", 8)], "page_id long, html string, text int")
    got = main_text.extract_main_text(pages)
    assert got.columns == ["page_id", "text"] and sorted(r.text for r in got.collect()) == ["", "", want, want]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_word_model_beats_the_unigram_baseline(spark):
    phrases = [prose(k, 6) for k in range(12)]
    texts = [" ".join(random.Random(k).choices(phrases, k=15)) for k in range(300)] + [None, ""]
    got = language_model.score_documents(documents(spark, texts), F.col("doc_id") % 5 == 1).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 302 and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.n_tokens for r in got if r.doc_id >= 300} == {1} and {r.train_tokens for r in got} == {sum(r.n_tokens for r in got if not r.held_out)}
    assert language_model.score_documents(documents(spark, texts).limit(0), F.lit(False)).count() == 0
    # Counted by hand: the base columns.
    words = {k: [*(text or "").lower().split(), None] for k, text in enumerate(texts)}
    counts = Counter(word for k, own in words.items() if k % 5 != 1 for word in own)
    total = sum(counts.values())
    for r in got:
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in words[r.doc_id])
        assert r.n_known == sum(word in counts for word in words[r.doc_id]) and math.isclose(r.base_score, base, rel_tol=1e-9)


def test_seating_figures_stay_exact_in_less_room():
    random_state, sweeps = np.random.default_rng(6), language_model.SWEEPS - language_model.BURN_IN
    customers = random_state.geometric(0.3, 20_000)
    tables = random_state.integers(sweeps, sweeps * customers + 1) / sweeps
    for values in (tables, customers - language_model.DISCOUNT * tables):
        packed = language_model._packed_shares(values)
        assert np.allclose(language_model._unpacked_shares(packed), values, rtol=1e-6, atol=0)
        assert len(packed) < 0.8 * len(language_model._packed(values.astype(np.float32)))


def test_word_model_knows_which_word_came_before(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # After each word comes one of its own two followers, whatever its ending.
    def chain(seed):
        random_state, at, out = random.Random(seed), seed % 26, []
        for _ in range(60):
            out.append(letters[at] + "-word")
            at = (3 * at + random_state.choice((1, 2))) % 26
        return " ".join(out)
    got = language_model.score_documents(documents(spark, [chain(k) for k in range(200)]), F.col("doc_id") % 5 == 1).collect()
    held = [r for r in got if r.held_out]
    tokens = sum(r.n_tokens for r in held)
    assert len(got) == 200 and 0.3 < -sum(r.score for r in held) / tokens < 0.4 and -sum(r.base_score for r in held) / tokens > 1.3


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<html><head><title>t</title></head><body><nav><a href=/>home</a></nav><script>var x='<p>no</p>'</script>"
            "<article><h1>Title</h1><p>One&amp;<b>two</b>\n three<p>Four<div class='comments'>reader</div></article><footer>foot</footer>")
    assert main_text.main_text(page) == "Title One&two three Four"
    assert main_text.main_text("<body><div class=menu>a b</div><div><p>long text here</p><p>and more</p></div>") == "long text here and more"
    assert [main_text.main_text(x) for x in (None, "", "plain", "<a<b <p")] == ["", "", "plain", "<a<b <p"]


def test_main_text_weighs_all_elements_whatever_their_names():
    long, more = "A long sentence of the story goes on. " * 8, "Another part of the story follows here. " * 8
    story = f"<p>{long}</p><p>{more}</p>"
    want = f"{long}{more}".strip()
    teaser = "<article><a href=x>Read this too</a> now</article>"
    assert main_text.main_text(f"<body><div>{story}</div><div>{teaser * 3}</div></body>") == want
    assert main_text.main_text(f"<body><article><p>{long}</p></article><article><p>{more}</p></article></body>") == want
    assert main_text.main_text(f"<body><article><h1>Title</h1><p><b>{long}</b><br></article></body>") == f"Title {long}".strip()


def test_main_text_keeps_wrappers_named_after_what_stands_beside_the_article():
    story = "A long sentence of the story goes on. " * 8
    side = "<div class=sidebar><p>Beside it</p></div>"
    for start, end in (("<div class='page has-sidebar'>", "</div>"), ("<form id=aspnetForm>", "</form>"), ("<main><div class=with-comments>", "</div></main>")):
        for name in ("article", "div"):
            assert main_text.main_text(f"<body>{start}<{name}><p>{story}</p></{name}>{side}{end}</body>") == story.strip()
    comments = f"<div class=comments><p>{story}</p><p>{story}</p></div>"
    assert main_text.main_text(f"<body><article><p>Short news.</p></article>{comments}</body>") == "Short news."


def test_quality_grades_hold_out(spark):
    bad, good = ["spam!!! " + prose(k, 20) for k in range(120)], [prose(k + 500, 20) for k in range(120)]
    docs = documents(spark, bad + good + [None, ""])
    labels = docs.where("doc_id % 2 = 0 and doc_id < 240").select("doc_id", (F.col("doc_id") >= 120).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    kept = {r.doc_id for r in quality.good_documents(docs, labels).where("doc_id % 2 = 1 and doc_id < 240").collect()}
    assert len(kept & set(range(120))) <= 2 and len(kept & set(range(120, 240))) >= 58
    assert quality.good_documents(docs, labels.limit(0)).columns == docs.columns
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()
    # Without good ones among the ratings, and with ids that repeat in both tables.
    abusive = labels.where("quality = 1").withColumn("toxic", F.lit(1))
    only = quality.good_documents(docs.union(docs), abusive.union(labels.where("quality = 0")).union(abusive))
    assert only.count() == 0
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_vector_search_is_exact(spark):
    random_state = np.random.default_rng(1)
    vectors = [[float(x) for x in random_state.normal(size=6)] for _ in range(300)] + [[0.5] * 6] * 60 + [None, [None] * 6, [float("nan")] * 6]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(4)
    got = sorted(map(tuple, vector_search.top_products(table, F.col("vec_id") % 20 == 0, 7, scale=64, block_queries=5).collect()))
    matrix = np.floor(64 * np.array(vectors[:360], np.float32).astype(float))
    want = []
    for query in range(0, 360, 20):
        scores = matrix @ matrix[query]
        best = [k for k in np.lexsort((np.arange(360), -scores)) if k != query][:7]
        want += [(query, rank + 1, int(k), float(scores[k])) for rank, k in enumerate(best)]
    assert got == want
    assert vector_search.top_products(table.limit(0), F.lit(True)).count() == 0
    # Repeated rows change nothing, and empty vectors meet only each other.
    odd = table.union(table.where("vec_id < 50")).union(spark.createDataFrame([(400, []), (401, []), (-20, [])], table.schema))
    again = sorted(map(tuple, vector_search.top_products(odd, F.col("vec_id") % 20 == 0, 7, scale=64).collect()))
    assert again == sorted(want + [(-20, 1, 400, 0.0), (-20, 2, 401, 0.0), (400, 1, -20, 0.0), (400, 2, 401, 0.0)])


def test_cover_tree_keeps_centres_apart():
    vectors = np.random.default_rng(3).normal(size=(3000, 3))
    root, order = vector_search.cover_tree(vectors)
    nodes = [root]
    for node in nodes:
        nodes += node.children
        assert np.linalg.norm(vectors[order[node.low:node.high]] - node.centre, axis=1).max() <= node.radius
        centres = np.array([child.centre for child in node.children])
        if len(centres):
            assert (centres[0] == node.centre).all() and sum(c.high - c.low for c in node.children) == node.high - node.low
            apart = np.linalg.norm(centres[:, None] - centres, axis=2)[np.triu_indices(len(centres), 1)]
            assert apart.min() >= max(c.radius for c in node.children) - 1e-6


def test_signatures_estimate_weighted_similarity():
    random_state = np.random.default_rng(3)
    items = random_state.integers(0, 2**63, 200).astype(np.uint64)
    one, two = random_state.uniform(0.2, 6, 200), random_state.uniform(0.2, 6, 200)
    marks = signatures(np.concatenate((items, items)), np.concatenate((one, two)), np.array([0, 200, 400, 400]), 8000)
    assert abs((marks[0] == marks[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03
    assert not marks[2].any()


def test_near_duplicates_share_a_class(spark):
    base = prose(9, 200)
    edited = [" ".join("new" if k == spot else w for k, w in enumerate(base.split())) for spot in (3, 90, 150)]
    docs = documents(spark, [prose(1, 80), base, *edited, base, None, "", "two words", "two words", prose(2, 80)])
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.classes(docs).collect()}
    assert got == {0: (0, 1), **{k: (1, 5) for k in range(1, 6)}, 6: (6, 1), 7: (7, 1), 8: (8, 2), 9: (8, 2), 10: (10, 1)}
    assert {r.doc_id for r in near_duplicates.one_of_each(docs).collect()} == {0, 1, 6, 7, 8, 10}
    assert near_duplicates.classes(docs.limit(0)).count() == 0
    shared_ids = spark.createDataFrame([(1, base), (1, None), (2, edited[0]), (None, base), (3, "other words")], "doc_id long, text string")
    assert Counter(tuple(r)[:2] for r in near_duplicates.classes(shared_ids).collect()) == {(1, 1): 2, (2, 1): 1, (None, None): 1, (3, 3): 1}
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)], "doc_id long, other long")
    assert {r.class_id for r in near_duplicates.components(chain).collect()} == {0}


def test_repeated_rows_and_rows_without_id_are_kept_once(spark):
    one, two, three = prose(40, 60), prose(41, 60), prose(42, 60)
    rows = [(5, one), (5, one), (5, two), (None, two), (None, three), (None, three), (7, one), (8, None), (8, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicates.one_of_each(docs).collect()
    assert Counter(map(tuple, got)) == Counter([(5, one), (5, two), (None, three), (8, None), (None, None)])


@pytest.mark.parametrize("setting, value", [("PART_WORDS", 2_000_000), ("PART_WORDS", 8_000), ("BUCKET_TEXTS", 10)])
def test_separately_edited_copies_are_grouped_as_by_comparing_all_pairs(spark, monkeypatch, setting, value):
    monkeypatch.setattr(near_duplicates, setting, value)
    base = prose(11, 200).split()
    pick = random.Random(4)
    texts = []
    for copy in range(400):
        words = list(base)
        for spot in pick.sample(range(200), pick.choice((2, 3, 3, 4))):
            words[spot] = f"edit{copy}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(196)} for t in texts]
    want = list(range(len(texts)))
    for one in range(len(texts)):
        for two in range(one):
            both = len(sets[one] & sets[two])
            if want[one] != want[two] and both >= 0.8 * (len(sets[one]) + len(sets[two]) - both):
                low, high = sorted((want[one], want[two]))
                want = [low if k == high else k for k in want]
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == want


def test_encoding_equals_the_public_tokenizer(spark):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = ["".join(pick.choice("ab '\n\tsredlvtm1é😀. =") for _ in range(pick.randrange(50))) for _ in range(2000)]
    texts += [None, "", "I'll we've 's  's", "=" * 500, "the" * 3000, "".join(pick.choice("qwertyuiop") for _ in range(5000))]
    rows = byte_pairs.decode(byte_pairs.encode(documents(spark, texts), RANKS), RANKS).collect()
    assert all(r.token_ids == public.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode() for r in rows)
    assert len(rows) == len(texts)


def test_decoding_a_large_batch_takes_little_memory(spark, monkeypatch):
    encoded = spark.createDataFrame([], "token_ids array<int>")
    monkeypatch.setattr(type(encoded), "mapInArrow", lambda self, rows, schema: rows)
    decode_batches = byte_pairs.decode(encoded, RANKS)
    ids = np.arange(2_000_000, dtype=np.int32) % 50_000
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(ids) + 1, 1000, dtype=np.int32)), pa.array(ids))
    tokens = byte_pairs.MergeTable(RANKS).tokens.to_pylist()
    tracemalloc.start()
    try:
        rows = n_bytes = 0
        for piece in decode_batches(iter([pa.record_batch([lists], ["token_ids"])])):
            rows += piece.num_rows
            n_bytes += sum(map(len, piece.column("decoded").to_pylist()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (rows, n_bytes) == (2000, 40 * sum(map(len, tokens[:50_000])))
    assert peak < 30e6


def test_repeated_lines_stay_once(spark):
    shared = "\n".join(prose(k, 8) for k in range(8))
    long_line = prose(30, 40)
    docs = documents(spark, [f"top\n{shared}\nend", f"{long_line}\nmine", f"other\n{shared}\n{long_line}\nlast", None, "", "top"])
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_runs.drop_repeated_runs(docs).collect()}
    assert got == {0: (f"top\n{shared}\nend", 0), 1: (f"{long_line}\nmine", 0), 2: ("other\nlast", 9), 3: (None, 0), 4: ("", 0), 5: ("top", 0)}


@pytest.mark.parametrize("lines, words", [(3, 18), (3, 17), (4, 13), (5, 10), (5, 19)])
def test_short_runs_of_fifty_words_are_found_between_any_lines(spark, lines, words):
    runs = ["\n".join(prose(1000 * lines + 10 * k + line, words) for line in range(lines)) for k in range(40)]
    around = [prose(20_000 + k, 3 + k % 16) for k in range(160)]
    texts = [f"{around[2 * k]}\n{run}\n{around[2 * k + 1]}\n{around[k]} x" for k, run in enumerate(runs)]
    texts += [f"{around[80 + 2 * k]}\n{run}" + f"\n{around[81 + 2 * k]}" * (k % 2) for k, run in enumerate(runs)]
    got = {r.doc_id: r.lines_removed for r in line_runs.drop_repeated_runs(documents(spark, texts)).collect()}
    assert got == {k: lines * (k >= 40) for k in range(80)}


def test_suffixes_are_sorted():
    random_state = np.random.default_rng(2)
    for size in range(1, 120):
        text = random_state.integers(0, 3, size).astype(np.uint8)
        suffixes = [text.tobytes()[k:] for k in suffix_order(text, size + 8)]
        assert suffixes == sorted(suffixes) and len(suffixes) == size


def test_only_chosen_suffixes_are_sorted():
    random_state = np.random.default_rng(3)
    for seed in range(20):
        text = random_state.integers(97, 99 + seed % 3, 2000).astype(np.uint8)
        for low, high in random_state.integers(0, 1400, (4, 2)):
            text[low:low + 600] = text[high:high + 600].copy()
        data, length = text.tobytes(), (40, 100, 400)[seed % 3]
        starts = random_state.random(2000) < 0.7
        starts[2000 - length + 1:] = False
        at = np.flatnonzero(starts)
        order = suffix_order(text, length, at)
        strings = [data[k:k + length] for k in order]
        assert sorted(order) == at.tolist() and strings == sorted(strings)
        seen = Counter(strings)
        assert np.flatnonzero(repeated_starts(text, starts, length)).tolist() == [k for k in at if seen[data[k:k + length]] > 1]


@pytest.mark.parametrize("largest_kind", [20_000, 1])
def test_repeated_strings_are_removed(spark, monkeypatch, largest_kind):
    monkeypatch.setattr(repeated_bytes, "LARGEST_KIND", largest_kind)
    passage, length = prose(4, 60), 100
    texts = [prose(k, 40) + passage[k:400] + prose(k + 50, 30) for k in range(12)] + [passage, passage, None, "", "ab" * 200]
    found = repeated_bytes.remove_repeated(documents(spark, texts), length, 30).collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + length] for t in data for k in range(len(t) - length + 1))
    for row in found:
        text = data[row.doc_id]
        gone = {k + i for k in range(len(text) - length + 1) if seen[text[k:k + length]] > 1 for i in range(length)}
        assert row.kept == bytes(b for k, b in enumerate(text) if k not in gone) and row.n_removed == len(gone)


def test_url_rules(spark):
    rules = [url_rules.Rule("allow", "com", "/"), url_rules.Rule("block", "Bad.com", "/a"), url_rules.Rule("allow", "ok.bad.com", "/a/")]
    urls = ["http://x.bad.com/a/b", "https://OK.bad.com/a/?q", "http://notbad.com/a", "http://bad.com", None, "bad.com/a", "ftp://bad.org/a#b"]
    table = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(table, rules).collect()}
    assert got == dict(zip(urls, [("bad.com/a", "block"), ("ok.bad.com/a/", "allow"), ("com/", "allow"), *[(None, "allow")] * 4]))
