"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.llm.decontamination import find_contamination
from tastekin.llm.jaccard_join import JaccardJoin
from tastekin.llm.language_id import identify_languages, train_language_model
from tastekin.llm.lm_scoring import score_documents
from tastekin.llm.mixing import plan_mix
from tastekin.llm.pii import IDENTIFIER_RULES, PII_KINDS, sanitise
from tastekin.llm.sharding import assign_shards, stored_size
from tastekin.llm.substring_dedup import find_repeated_passages
from tastekin.llm.token_counts import count_tokens
from tastekin.llm.vector_search import top_inner_products, filter_valid_vectors

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16


def read(spark: SparkSession, data: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data}/{table}.parquet")


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the tokens in each document using the default vocabulary."""
    counts = count_tokens(read(spark, data))
    return counts.select("doc_id", "n_tokens", "unigram_tokens", "unigram_score")


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    plan = plan_mix(read(spark, data), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def lm_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document with a trigram language model, holding out a tenth from training."""
    return score_documents(read(spark, data), held_out=_in_fold(0, of=10))


def jaccard_components(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's connected component at four-word shingle similarity >= 0.85."""
    return JaccardJoin(read(spark, data), shingle_words=4, threshold=0.85).components()


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Find contaminated documents, returning one row per document and matched benchmark item."""
    return find_contamination(read(spark, data), read(spark, data, "benchmark"))


def hilbert_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, and add their sizes and checksums."""
    balance_mode = "rows"
    return assign_shards(read(spark, data), SHARDS, law=balance_mode).select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit(balance_mode).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Summarise PII per document: counts by kind, an identifier span hash and all spans as text."""
    return sanitise(read(spark, data)).selectExpr(
        "doc_id",
        *(
            f"bigint(size({_filter_spans_sql(kind)})) AS n_{kind}"
            for kind in IDENTIFIER_RULES
        ),
        f"sha2({_format_spans_sql(IDENTIFIER_RULES)}, 256) AS base_sha256",
        f"{_format_spans_sql(PII_KINDS)} AS spans",
        f"bigint(size({_filter_spans_sql('term')})) AS n_term",
    )


def language_id(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language, holding out a third from training for evaluation."""
    docs = read(spark, data).withColumn("held_out", _in_fold(1, of=3))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_top_k(spark: SparkSession, data: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, in fixed point with 8 fractional bits."""
    vectors = filter_valid_vectors(read(spark, data, "embeddings")).withColumn(
        "embedding", F.expr("transform(embedding, x -> floor(256 * double(x)))")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Find ranges of at least 50 words that exactly or nearly duplicate an earlier document."""
    return find_repeated_passages(read(spark, data))


def _filter_spans_sql(kind: str) -> str:
    return f"filter(spans, span -> span.kind = '{kind}')"


def _format_spans_sql(kinds: Iterable[str]) -> str:
    """Build SQL that formats spans as comma-separated ``kind:start:end``, grouped by kind."""
    spans = f"concat({', '.join(map(_filter_spans_sql, kinds))})"
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Always false for a null ID."""
    return F.expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")
