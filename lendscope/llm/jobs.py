"""Corpus jobs. Each takes ``(spark, data_dir)`` and runs an operator over a full table in that directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.decontamination import find_contamination
from lendscope.llm.embedding_dedup import find_embedding_duplicates
from lendscope.llm.extraction import MainTextModel
from lendscope.llm.mixing import MixConfig, plan_mix
from lendscope.llm.page_layouts import generate_labelled_pages
from lendscope.llm.sharding import assign_shards, build_exact_duplicate_edges
from lendscope.llm.text_dedup import find_near_duplicates
from lendscope.llm.toxicity import ToxicityModel
from lendscope.llm.url_filter import ALLOW, BLOCK, classify_urls
from lendscope.runtime import create_local_df
from lendscope.sources.tables import read_raw_table

N_SHARDS = 16
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2, n_shards=N_SHARDS)
# Host, path and action of each rule.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set for model evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    return ToxicityModel.fit(documents, labels.filter(~is_held_out(F.col("doc_id"))))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_raw_table(spark, data_dir, "documents"),
        read_raw_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow if none matches)."""
    rules = create_local_df(spark, URL_RULES, "host string, path string, action string")
    return classify_urls(read_raw_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, whether it is at least 0.7, and whether its label was held out."""
    documents = read_raw_table(spark, data_dir, "documents")
    scored_df = fit_toxicity(
        documents, read_raw_table(spark, data_dir, "labels")
    ).score(documents)
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by bytes, co-locating exact duplicates.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding shards rebuilds a balanced layout.
    """
    documents = read_raw_table(spark, data_dir, "documents").select("doc_id", "text")
    checksummed_df = documents.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    sharded_df = assign_shards(
        checksummed_df, build_exact_duplicate_edges(documents), N_SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, source target and assigned shards under ``TRAINING_MIX``."""
    plan_df = plan_mix(read_raw_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "shards")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text without boilerplate (menus, ads, comments, etc.) and its length in code points."""
    pages = MainTextModel.fit(generate_labelled_pages(spark)).extract(
        read_raw_table(spark, data_dir, "pages")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count, duplicate cluster and ``kept`` flag at cosine similarity >= 0.95."""
    return find_embedding_duplicates(
        read_raw_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate cluster and ``kept`` flag at five-word shingle Jaccard similarity >= 0.85."""
    return find_near_duplicates(
        read_raw_table(spark, data_dir, "documents"), threshold=0.85
    )
