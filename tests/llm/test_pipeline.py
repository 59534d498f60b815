"""The whole pipeline on a small corpus with odd rows. All texts are made up for the test."""

import random

import corpus_pipeline

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau über ñandú 42".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, scratch_dir):
    good = {k: prose(k, 60) for k in range(300)}
    bad = {k: "spam!!! " + prose(k, 20) for k in range(300, 600)}
    passage, item = "\n".join(prose(1000 + k, 25) for k in range(4)), prose(2000, 30)
    others = [(600, f"{prose(600, 50)}\n{passage}"), (601, f"{prose(601, 50)}\n{passage}\n{prose(602, 30)}"), (602, good[7] + " more"),
              (603, f"{prose(603, 40)} {item}"), (None, f"{prose(604, 40)} {item}"), (None, prose(605, 40)), (606, None), (607, ""),
              (608, prose(608, 30_000)), (5, good[5])]
    rows = [(k, text, "en", "web", None if text is None else len(text)) for k, text in [*good.items(), *bad.items(), *others]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300), 0) for k in range(0, 600, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns[:5] == docs.columns and set(result.columns[5:]) == {"token_ids", "lossless"}
    kept = result.collect()
    assert all(row.lossless for row in kept)
    texts = {row.doc_id: row.text for row in kept if row.doc_id is not None}
    assert [row.text for row in kept if row.doc_id is None] == [prose(605, 40)]
    assert len(kept) == len(texts) + 1
    assert {k: texts.get(k) for k in range(300)} == good
    assert len(set(texts) & set(bad)) <= 6 and not set(texts) & {602, 603}
    assert texts[600] == others[0][1] and texts[601] == f"{prose(601, 50)}\n{prose(602, 30)}"
    assert texts[608] == prose(608, 30_000)
