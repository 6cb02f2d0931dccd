import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastekin.llm.language_id import (
    NgramFeatures,
    identify_languages,
    filter_identified,
    train_language_model,
)
from tests.llm.corpus import collect_by_doc_id, documents, with_clashing_columns
from tests.support import assert_same_rows

LABELLED_DOCS = [
    (0, "the thing with the weather", "en"),
    (1, "whether they think so", "en"),
    (1, "whether they think so", "en"),
    (None, "das Wetter ist schön für die Tür", "de"),
    (3, None, "fr"),
    (4, "sans langue", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_DOCS))


def bucket_counts(features, texts, step=1000):
    counts = [Counter() for _ in texts]
    for rows, starts, buckets in features.sparse_rows(
        pa.array(texts, pa.string()), step
    ):
        buckets_by_doc = np.split(np.array(buckets), starts[1:], axis=1)
        for doc_counts, doc_buckets in zip(counts[rows], buckets_by_doc, strict=True):
            doc_counts.update(doc_buckets.ravel().tolist())
    return counts


def test_features_are_independent_of_adjacent_rows_and_batch_size():
    texts = ["Abab", None, "", "é😀" * 9, "x"]
    features = NgramFeatures()
    unbatched_counts = [bucket_counts(features, [text])[0] for text in texts]
    assert bucket_counts(features, texts, step=5) == unbatched_counts
    padded = "  abab  "
    ngram_counts = Counter(
        padded[end - n : end] for end in range(3, 9) for n in (1, 2, 3)
    )
    assert sorted(unbatched_counts[0].values()) == sorted(ngram_counts.values())


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["wet", "the Tür", "die", "z"]
    num_buckets = 1 << model.features.bits
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    for doc_id, doc_counts in enumerate(bucket_counts(model.features, texts)):
        joint = {}
        for language in ("de", "en"):
            examples = [text for _, text, lang in LABELLED_DOCS if lang == language]
            class_counts = sum(bucket_counts(model.features, examples), Counter())
            factors = (
                ((class_counts[b] + 0.1) / (class_counts.total() + 0.1 * num_buckets))
                ** n
                for b, n in doc_counts.items()
            )
            joint[language] = len(examples) * math.prod(factors)
        expected_lang = max(joint, key=joint.get)
        assert predictions[doc_id].lang_pred == expected_lang
        assert predictions[doc_id].score == pytest.approx(
            joint[expected_lang] / sum(joint.values()), abs=1e-4
        )


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    texts = [
        "the weather " * 2000 + "schön für die Tür " * 40_000,
        None,
        "",
        "12 + 3 😀 Ⅳ",
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "lang_pred", "score")
    predictions_df = identify_languages(docs_df, model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(
        predictions_df, [(0, "de", 1.0), *((n, "und", 0.0) for n in (1, 2, 3))]
    )
    assert_same_rows(filter_identified(docs_df, model), docs_df.filter("doc_id = 0"))


def test_rejects_unseen_script_despite_high_posterior(spark, model):
    docs_df = documents(spark, ["the weather", "漢字仮名" * 5000])
    known, unseen = (
        row
        for _, row in sorted(
            collect_by_doc_id(identify_languages(docs_df, model)).items()
        )
    )
    assert unseen.score > 0.99 and unseen.evidence < 0 < known.evidence
    assert_same_rows(filter_identified(docs_df, model), docs_df.filter("doc_id = 0"))


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_model_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError, match="hash bits"):
        train_language_model(documents(spark, LABELLED_DOCS), NgramFeatures(bits=25))
