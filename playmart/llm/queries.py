"""The corpus operators applied to whole tables, with the parameters used in production.

Each function takes (spark, root), where ``root`` holds the tables ``documents``,
``pages``, ``benchmark`` and ``labels``. Long results (texts, ids, spans) are returned
as counts and digests, which tell whether two runs agree.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (bpe, decontaminate, fingerprints, html_extract, jaccard_join, pii, quality, sharding, suffix_dedup,
                          toxicity, url_filter, whitening)
from playmart.llm.url_filter import Rule
from playmart.sources.tables import read_table

URL_RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
# Site names of advertisers, betting, adult and pill sellers whose pages are kept out.
BLOCKED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
# Documents with this probability of being toxic or more are rejected.
TOXIC_SCORE = 0.7
# Documents with this probability of being good or more are taken.
GOOD_SCORE = 0.7
# Surrogates are only as secret as this key. Set one to get the same surrogates again; else each session draws its own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, per document."""
    done = bpe.encode_documents(read_table(spark, root, "documents"), tokenizer_file())
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of ten words or more from the benchmark's test items."""
    found = decontaminate.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url, by host and path rules and a list of blocked sites."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES, BLOCKED_SITES)


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, root, "documents"), "doc_id", SHARDS)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    done = fingerprints.edit_likeness(read_table(spark, root, "documents"))
    return done.select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without the parts around it."""
    pages = read_table(spark, root, "pages")
    text = html_extract.main_text(pages, html_extract.fit(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: a third, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; the labels of every third document are held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text; the labels of a quarter of the documents are held out."""
    docs = read_table(spark, root, "documents")
    apart = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
    model = quality.fit(docs, read_table(spark, root, "labels").where(~apart(F.col("doc_id"))))
    scored = docs.select("doc_id", apart(F.col("doc_id")).alias("held_out"),
                         quality.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading components of every embedding, uncorrelated and of unit variance."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def replace_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for personal data, and how many entities of which kinds were replaced."""
    done = pii.replace_personal_data(read_table(spark, root, "documents"), SURROGATE_KEY)
    return done.select("doc_id", "text", F.size("entities").cast("long").alias("n_replaced"),
                       F.array_sort(F.array_distinct("entities.kind")).alias("kinds"))


def group_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles or more, link by link."""
    return jaccard_join.near_documents(read_table(spark, root, "documents"))


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that the corpus holds earlier."""
    done = suffix_dedup.remove_repeats(read_table(spark, root, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return done.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
