"""One report per operator over a folder of Parquet tables, as ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlbook.llm import (
    byte_pairs, credentials, decontaminate, language_model, line_runs, main_text, near_duplicates, plane_clusters, quality,
    repeated_bytes, url_rules, vector_search, word_runs as runs)
from pnlbook.llm.url_rules import ALLOW, BLOCK, Rule

URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words shared with benchmark items in runs of 13, which items, and the verdict."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's main text and its length in characters."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Per document the number of token ids, a digest of them, and one of the bytes they decode to.

    ``tokenizer_folder`` holds the vocabulary file; by default the one that TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's host and path, the rule that decides, and whether the page is allowed."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, its chances of a higher grade, and whether to keep it.

    Grades: 0 badly written, 1 well written but abusive, 2 good.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_on_ratings(documents, _table(spark, folder, "labels"), quality.text_grade())
    graded = quality.grade_documents(documents, model)
    return graded.select("doc_id", "expected_grade", F.element_at("tail_chances", 1).alias("chance_written_well"),
                         F.element_at("tail_chances", 2).alias("chance_good"),
                         (F.element_at("tail_chances", 2) >= 0.5).alias("keep"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_runs.drop_repeated_runs(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, named by its smallest document id, and the class's size."""
    return near_duplicates.classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of it lies in 400-byte strings that stand elsewhere too, and a digest of the rest."""
    found = repeated_bytes.remove_repeated(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others, in whole 64ths per component."""
    found = vector_search.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20, scale=64)
    return found.withColumn("score", F.col("score").cast("long"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a word model learnt from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(_table(spark, folder, "documents"), held_out)


def word_runs(documents: DataFrame) -> DataFrame:
    """Per document its runs of repeated words: their number, the longest, and digests of all and of the text without them."""
    found = runs.collapse_runs(documents)
    # The greatest of these is the longest run, of equally long ones the first, then the one of smallest period.
    order = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length, (-run.start).alias("before"), (-run.period).alias("rate"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = found.withColumn("longest", order).withColumn("lines", F.array_join(lines, ""))
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.rate")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many credentials of each plain kind it holds, a digest of their places, and all places found."""
    found = credentials.find_credentials(_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("credentials", lambda span: span.kind < len(credentials.STRONG))

    def count(kind: str) -> Column:
        # A second parameter of the lambda would be the span's place in the array.
        of_kind = F.filter("credentials", lambda span: span.kind == credentials.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in credentials.STRONG]
    return found.select("doc_id", *counts, F.sha2(credentials.listed(plain), 256).alias("base_sha256"),
                        credentials.listed(F.col("credentials")).alias("spans"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster of eight after ten rounds, in whole 1024ths per component, and the clusters' figures."""
    vectors = plane_clusters.whole_vectors(_table(spark, folder, "embeddings"), scale=1024)
    first = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found = plane_clusters.cluster_vectors(vectors, first)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
