"""Named corpus jobs: each reads its table under a base folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.llm import (
    decontamination,
    lexical_search,
    license_scan,
    line_frequency,
    packing,
    passages,
    personal_data,
    sharding,
    shingle_join,
    token_counts,
    url_rules,
    vector_search,
)
from tvpulse.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    judged = line_frequency.judge(read_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shuffled shard and slot of every document, 16 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shard(docs, "doc_id", ["size", "text_crc32"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path and allow or block verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages"), rules)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces packed into sequences of 2048 tokens."""
    packed = packing.pack(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 4096 tokens."""
    counts = token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a test item of the benchmark, with the edits between them."""
    return decontamination.find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.find_notices(read_table(spark, base, "documents"))


def document_links(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by 85 % of their four-word shingles."""
    return shingle_join.link_documents(read_table(spark, base, "documents"), width=4, similarity=0.85)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_spans(read_table(spark, base, "documents"))
    spans, kinds = F.col("spans"), ["email", "ip", "card", "phone"]
    listed = lambda part: F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    counts = [F.size(F.filter(spans, of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    base_only = F.filter(spans, lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base_only), 256).alias("base_sha256"), listed(spans).alias("spans"))


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that repeat across documents and the copies to remove."""
    return passages.repeated_passages(read_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, base, "embeddings")
    return vector_search.nearest(embeddings, embeddings.where("vec_id % 20 = 0"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, base, "documents"))
    return lexical_search.rank(index, read_table(spark, base, "benchmark"))
