"""The corpus operators as jobs over a tables folder, with the parameters they
are run with. Each takes ``(spark, tables_dir)`` and covers the whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import written
from stratum.llm.decontamination import find_passages
from stratum.llm.interactions import audit_filters
from stratum.llm.language import identify_language, train_language_model
from stratum.llm.mixing import mix_sources
from stratum.llm.neardup import similar_groups
from stratum.llm.nearest import top_k, whole_components
from stratum.llm.pseudonyms import pseudonymize
from stratum.llm.quality import judge_quality, measure_texts
from stratum.llm.repeats import drop_repeats
from stratum.llm.sharding import shard_texts
from stratum.llm.tokens import count_tokens
from stratum.llm.urls import Rule, judge_urls
from stratum.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mixture whose sources weigh as the square
    roots of their sizes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, "source", "doc_id")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words that lie in benchmark passages of ten words, and
    a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, "text", read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, tokenizer: str = "word_bpe_49k.json", limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``limit`` tokens. The tokenizer's folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, "text", definition).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that never saw a third of
    them, which ``held_out`` marks."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out("doc_id"))
    model = train_language_model(docs.filter("not held_out"), "text", "lang", "doc_id")
    return identify_language(docs, "text", model).select("doc_id", "held_out", "lang_pred", "score")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for its personal data. Whoever knows the
    ``key`` can reverse them. Pass one to link values across runs; without it,
    the run draws its own, which nobody learns."""
    return pseudonymize(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text", key or secrets.token_hex(32))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule statistics of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = written(measure_texts(docs, "text").select("doc_id", "counts"), "quality")
    judged = judge_quality(measured, "doc_id", read_table(spark, tables_dir, "labels"), "doc_id", "quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"counts.{name}" for name in names], "base_failed", "kept", "anomaly")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot; shards are nearly equal in bytes and
    hold all copies of a text."""
    placed = shard_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text", shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule or terms that decided."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), "url", URL_RULES).drop("url")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document over links of 0.9 similarity or more between
    sets of three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), "doc_id", "text", words=3, percent=90)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return audit_filters(docs, "doc_id", "source", "text", read_table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by the inner
    product of components in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("steps", whole_components(F.col("embedding")))
    return top_k(vectors, "vec_id", "steps", F.col("vec_id") % 50 == 0)
