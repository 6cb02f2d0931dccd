"""Test the pipeline and the operators, with their production settings, on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tastekin.llm import queries
from tests.llm.corpus import ngrams, split_words
from tests.llm.plain_versions import (
    PassageIndex,
    all_links,
    top_k_matches,
    identifier_spans,
    shingle_set,
    connected_component_labels,
)
from tests.support import assert_same_rows, read_input

QUERIES = """
    token_counts source_mix lm_scores jaccard_components benchmark_leaks hilbert_shards
    personal_data language_id exact_top_k repeated_passages
""".split()


@pytest.fixture(scope="module")
def result(spark, small_data):
    def run_query(name):
        return sorted(getattr(queries, name)(spark, small_data).collect())

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERIES}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def docs(small_data):
    return sorted(read_input(small_data, "documents"), key=lambda doc: doc["doc_id"])


def assign_fold(doc, num_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds


def test_token_counts(result, docs):
    for row, doc in zip(result("token_counts"), docs, strict=True):
        assert (
            len(split_words(doc["text"]))
            <= row.n_tokens
            <= len(doc["text"].encode()) + 1
        )


def test_source_mix(result, docs):
    totals, targets = Counter(), {}
    for row, doc in zip(result("source_mix"), docs, strict=True):
        assert row.size == len(split_words(doc["text"])) and row.taken <= 3 * row.size
        totals[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    assert totals == pytest.approx(targets, rel=0.001)
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in result("source_mix"))
    )


def test_lm_scores(result, docs):
    assert [row.held_out for row in result("lm_scores")] == [
        assign_fold(doc, 10) == 0 for doc in docs
    ]
    held_out = [row for row in result("lm_scores") if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_jaccard_components(result, docs):
    shingle_sets = [shingle_set(doc["text"], 4) for doc in docs]
    labels = connected_component_labels(
        range(len(shingle_sets)), all_links(shingle_sets, 0.85)
    )
    doc_ids = [doc["doc_id"] for doc in docs]
    expected = [
        (doc_ids[n], len(shingle_sets[n]), doc_ids[root]) for n, root in labels.items()
    ]
    assert_same_rows(result("jaccard_components"), expected)


def test_benchmark_leaks(result, docs, small_data):
    items = read_input(small_data, "benchmark")
    expected = [
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    ]
    assert expected
    assert_same_rows([row[:2] for row in result("benchmark_leaks")], expected)


def test_hilbert_shards(result, docs):
    for row, doc in zip(result("hilbert_shards"), docs, strict=True):
        text_bytes = doc["text"].encode()
        assert row[:4] == (
            doc["doc_id"],
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
        )
    sizes = Counter(row.shard for row in result("hilbert_shards"))
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_personal_data(result, docs):
    for row, doc in zip(result("personal_data"), docs, strict=True):
        spans = identifier_spans(doc["text"])
        serialised_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert row[1:5] == tuple(
            serialised_spans.count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            row.spans.startswith(serialised_spans)
            and row.spans.count("term") == row.n_term
        )


def test_language_id(result, docs):
    rows = result("language_id")
    assert [row.held_out for row in rows] == [assign_fold(doc, 3) == 1 for doc in docs]
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, docs) if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_exact_top_k(result, small_data):
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_input(small_data, "embeddings")
    ]
    query_vectors = [vector for vector in vectors if vector[0] % 50 == 0]
    assert_same_rows(result("exact_top_k"), top_k_matches(query_vectors, vectors, 5))


def test_repeated_passages(result, docs):
    reported = {
        (r.doc_id, pos)
        for r in result("repeated_passages")
        for pos in range(r.start, r.end)
    }
    seen, repeated = set(), set()
    for doc in docs:
        passages = list(map(hash, ngrams(split_words(doc["text"]), 50)))
        starts = [start for start, passage in enumerate(passages) if passage in seen]
        repeated.update(
            (doc["doc_id"], pos) for pos in {s + n for s in starts for n in range(50)}
        )
        seen.update(passages)
    assert repeated and repeated <= reported


def test_every_reported_word_is_in_near_duplicate_of_earlier_passage(result, docs):
    index = PassageIndex()
    for doc in docs:
        shingles, verified_end = list(map(hash, ngrams(split_words(doc["text"]), 5))), 0
        spans = [
            row for row in result("repeated_passages") if row.doc_id == doc["doc_id"]
        ]
        for pos in (pos for row in spans for pos in range(row.start, row.end)):
            if pos >= verified_end:
                starts = range(pos, max(pos - 50, -1), -1)
                ends = (
                    s + 50
                    for s in starts
                    if index.resemble(shingles[s : s + index.SPAN])
                )
                verified_end = next(ends, 0)
            assert pos < verified_end, (doc["doc_id"], pos)
        index.add(shingles)


def test_pipeline_applies_every_stage(spark, tiny_data, monkeypatch):
    def spy_on_stage(stage_fn):
        def record_then_run(spark, docs, data):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(sorted(docs.collect()))
            return stage_fn(spark, docs, data)

        return record_then_run

    stage_inputs = []
    stages = [
        (name, spy_on_stage(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded = corpus_pipeline.run(spark, tiny_data).collect()
    raw, identified, deduplicated, clean, mixed = stage_inputs

    assert set(identified) <= set(raw) and len(identified) > 0.98 * len(raw)
    edges = all_links([shingle_set(doc.text, 5) for doc in identified], 0.8)
    roots = set(connected_component_labels(range(len(identified)), edges).values())
    assert edges and deduplicated == [identified[root] for root in sorted(roots)]
    items = [item["text"] for item in read_input(tiny_data, "benchmark")]
    assert (
        deduplicated
        != clean
        == [d for d in deduplicated if not any(item in d.text for item in items)]
    )
    words_before, words_after = (
        sum(len(split_words(doc.text)) for doc in table) for table in (clean, mixed)
    )
    assert set(mixed) < set(clean) and words_after == pytest.approx(
        words_before, rel=0.02
    )
    assert sorted(row[:5] for row in sharded) == mixed
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)
