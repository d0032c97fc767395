"""From raw documents to token ids for training a language model.

The stages drop toxic documents, keep one of each group of near duplicates, drop what
holds passages of the benchmark, put surrogates in place of personal data, and encode
what is left. Each stage takes (spark, docs, root) and works on all documents that the
one before kept; all but the last return the columns of ``documents``.

A document with a null text counts as empty and passes every filter. Documents without
an id are never dropped as duplicates. Rows that repeat an id are one document and stay
or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, decontaminate, jaccard_join, pii, queries, toxicity
from playmart.session import fresh_path
from playmart.sources.tables import read_table


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches: some are very long, and 10,000 at once take up a whole executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose probability of being toxic is below the limit."""
    bound_batches(spark)
    labels = read_table(spark, root, "labels").where(~queries.held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    return docs.where(toxicity.toxicity(docs, model, F.col("text")) < queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each group linked by near equal texts."""
    bound_batches(spark)
    groups = jaccard_join.near_documents(docs)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents without passages of ten words or more from the benchmark."""
    bound_batches(spark)
    patterns = decontaminate.share_windows(read_table(spark, root, "benchmark"))
    return docs.where(decontaminate.hit_words(F.col("text"), patterns) == 0)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text; nothing is dropped."""
    bound_batches(spark)
    done = docs.withColumn("text", pii.surrogate_text(F.col("text"), queries.SURROGATE_KEY))
    return done.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text (little-endian, 32 bits each), with a digest of the text decoded from them."""
    bound_batches(spark)
    # Executors still hold memory of the earlier stages, so tasks remember fewer words.
    done = bpe.encode_documents(docs, queries.tokenizer_file(), words=100_000)
    return done.select("doc_id", "n_tokens", "ids", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again by the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
