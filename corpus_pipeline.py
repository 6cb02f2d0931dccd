"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastekin.llm.decontamination import drop_contaminated
from tastekin.llm.jaccard_join import drop_near_duplicates
from tastekin.llm.language_id import filter_identified, train_language_model
from tastekin.llm.mixing import mix_sources
from tastekin.llm.queries import SHARDS, SOURCE_WEIGHTS, read
from tastekin.llm.sharding import assign_shards
from tastekin.llm.staging import stage
from tastekin.sources.scratch import discard


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop documents whose language cannot be identified."""
    return filter_identified(docs, train_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards of roughly equal byte size."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
