"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.llm.arrays import lengths_to_offsets, slice_by_bytes

UNDETERMINED = "und"

_PREDICTION_COLUMNS = ["lang_pred", "score", "evidence"]
# Limits the collected and broadcast model to 128 MB of float32 values.
_MAX_MODEL_CELLS = 1 << 25
_BATCH_BYTES = 2 << 20
_MAX_CELLS_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Lower-cased n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def sparse_rows(
        self, texts: pa.Array, chunk_size: int
    ) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """Yield the feature matrix in chunks of ``chunk_size`` characters, splitting long texts.

        Each chunk holds the rows it covers, their start offsets within the chunk, and the bucket at
        each position for every n-gram length. Texts are padded with spaces on both sides.
        """
        padding = " " * (self.longest - 1)
        for batch_rows in slice_by_bytes(texts, _BATCH_BYTES):
            lowercased = pc.utf8_lower(texts[batch_rows]).to_pylist()
            padded = [(text or " ") + padding for text in lowercased]
            offsets = lengths_to_offsets([len(text) for text in padded])
            code_points = np.frombuffer(
                "".join([padding, *padded]).encode("utf-32-le"), np.uint32
            )
            for start in range(0, offsets[-1], chunk_size):
                end = min(start + chunk_size, offsets[-1])
                start_row, end_row = np.searchsorted(offsets, [start + 1, end]) - [1, 0]
                chunk_rows = slice(
                    batch_rows.start + start_row, batch_rows.start + end_row
                )
                buckets = self._buckets(code_points[start : end + len(padding)])
                yield chunk_rows, np.maximum(
                    offsets[start_row:end_row] - start, 0
                ), buckets

    def _buckets(self, code_points: np.ndarray) -> list[np.ndarray]:
        hashes, buckets = np.uint32(1), []
        for lag in range(self.longest):
            lagged = code_points[self.longest - 1 - lag : len(code_points) - lag]
            hashes = (hashes + lagged) * _HASH_MULTIPLIER
            buckets.append(hashes >> np.uint32(32 - self.bits))
        return buckets


@dataclass(frozen=True)
class LanguageModel:
    features: NgramFeatures
    #: In alphabetical order.
    languages: list[str]
    log_priors: np.ndarray
    #: The log-probability of each bucket (row) in each language (column).
    log_probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the n-gram counts of each full ``text`` by ``lang``, skipping rows missing either.

    Each task emits one partial count per language and bucket. Raises ``ValueError`` if the matrix
    would exceed 2^25 cells, which is 256 languages with the default features.
    """
    labelled_docs = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    max_languages = _MAX_MODEL_CELLS >> features.bits
    num_buckets = 1 << features.bits
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {features.bits} hash bits"
        )
    languages = list(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(num_buckets, np.int64)
        )
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, _, buckets in features.sparse_rows(texts, _MAX_CELLS_PER_BATCH):
                    totals[language.as_py()] += np.bincount(
                        np.concatenate(buckets), minlength=num_buckets
                    )
        for language, counts in totals.items():
            nonempty_buckets = np.flatnonzero(counts)
            cell_indices = nonempty_buckets * len(languages) + languages.index(language)
            yield pa.record_batch({"cell": cell_indices, "n": counts[nonempty_buckets]})

    partial_counts = labelled_docs.mapInArrow(count_ngrams, "cell long, n long")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((num_buckets, len(languages)), smoothing, np.float32)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
    counts /= counts.sum(axis=0, dtype=np.float64)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        features, languages, np.log(priors / priors.sum()), np.log(counts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and its ``evidence``.

    The posterior is normalised over the trained languages only. ``evidence`` is the log-likelihood
    ratio of the text under the predicted language versus uniformly random n-grams, so it is
    negative for a script the model has not seen. Each text is classified in full and independently.

    Null texts and texts without letters get ``und`` and zeros, as do all texts if the model has no
    languages. Ties are broken alphabetically.
    """
    if not model.languages:
        return docs.withColumns(
            dict(zip(_PREDICTION_COLUMNS, map(F.lit, (UNDETERMINED, 0.0, 0.0))))
        )
    features = model.features
    languages = np.array(model.languages)
    log_priors = model.log_priors
    uniform_log_prob = np.float32(-features.bits * np.log(2))
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities - uniform_log_prob
    )

    @F.arrow_udf("lang_pred string, score double, evidence double")
    def predict(texts: pa.Array) -> pa.Array:
        log_joint = np.tile(log_priors, (len(texts), 1))
        for rows, starts, buckets in features.sparse_rows(
            texts, _MAX_CELLS_PER_BATCH // len(languages)
        ):
            position_scores = sum(
                log_ratios.value.take(bucket, axis=0) for bucket in buckets
            )
            log_joint[rows] += np.add.reduceat(
                position_scores, starts, dtype=np.float64
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = [any(map(str.isalpha, text.as_py() or "")) for text in texts]
        best_index = log_joint.argmax(axis=1)
        scores = np.where(
            has_letter, [posterior, log_joint.max(axis=1) - log_priors[best_index]], 0.0
        )
        labels = np.where(has_letter, languages[best_index], UNDETERMINED)
        return pa.StructArray.from_arrays([labels, *scores], _PREDICTION_COLUMNS)

    # Mark the UDF nondeterministic so a filter on the prediction does not evaluate it twice.
    predict_udf = predict.asNondeterministic()
    predictions = docs.withColumn(
        "lang_pred", predict_udf(F.col("text").cast("string"))
    )
    return predictions.withColumns(
        {c: F.col("lang_pred")[c] for c in _PREDICTION_COLUMNS}
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the unchanged rows whose predicted language scores at least ``min_score``.

    Drops texts without letters and texts that fit no trained language better than chance.
    """
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_identified = (F.col("evidence") > 0) & (F.col("score") >= min_score)
    return predictions.filter(is_identified).select("row.*")
