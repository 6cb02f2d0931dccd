from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastekin.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tastekin.llm.set_overlaps import find_spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    with_clashing_columns,
)
from tests.llm.plain_versions import all_links, shingle_set, connected_component_labels
from tests.support import assert_same_rows


def make_near_duplicate_groups():
    """Build groups of similar texts.

    Includes exact duplicates, near duplicates with and without their original, a chain of
    overlapping texts, and texts with a shared footer.
    """
    original = random_words(120, 1)
    omitted_original = random_words(90, 2)
    chain_words = random_words(400, 3)
    footer = random_words(60, 4)
    word_lists = [replace_random_words(original, seed % 5, seed) for seed in range(70)]
    word_lists += [
        replace_random_words(omitted_original, 1, seed) for seed in range(30)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(280, -1, -7)]
    word_lists += [
        random_words(length, 100 + length) + footer for length in range(1, 25)
    ]
    word_lists += [original[:length] for length in range(95, 110)]
    word_lists += [
        random_words(23, 5),
        random_words(20, 5),
        random_words(24, 6),
        random_words(20, 6),
        ["la"] * 50,
        ["LA"] * 9,
    ]
    word_lists += [
        random_words(30_000, 7),
        replace_random_words(random_words(30_000, 7), 40, 0),
        ["one"],
        ["a", "b"],
    ]
    return [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "words, threshold, chunk_sets",
    [(4, 0.85, 512), (4, 0.85, 6), (5, 0.8, 11), (1, 1.0, 512)],
)
def test_join_matches_all_pairs_comparison(
    spark, concurrently, words, threshold, chunk_sets
):
    def run_join(words, threshold, chunk_sets):
        join = JaccardJoin(
            documents(spark, make_near_duplicate_groups()), words, threshold, chunk_sets
        )
        return (
            join.components().collect(),
            join.members().collect(),
            join.links().collect(),
        )

    components, members, edges = concurrently(run_join)
    shingle_sets = [shingle_set(text, words) for text in make_near_duplicate_groups()]
    expected_edges = all_links(shingle_sets, threshold)
    labels = connected_component_labels(range(len(shingle_sets)), expected_edges)
    assert_same_rows(
        components,
        [(i, len(shingles), labels[i]) for i, shingles in enumerate(shingle_sets)],
    )
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    assert_same_rows(
        members,
        [
            (i, len(shingles), canonical_ids[i])
            for i, shingles in enumerate(shingle_sets)
        ],
    )
    assert_same_rows(
        edges,
        [(i, j, sim) for i, j, sim in expected_edges if {i, j} <= set(canonical_ids)],
    )


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_spanning_edges_preserve_connected_components(edges):
    labels = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    spanning_edges = zip(*find_spanning_edges(*np.array(edges, int).reshape(-1, 2).T))
    assert dict(spanning_edges) == {
        node: root for node, root in labels.items() if node != root
    }


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(random_words(200, 1))
    near_duplicate = " ".join(replace_random_words(random_words(200, 1), 1, 0))
    rows = [
        (5, text),
        (5, text),
        (9, near_duplicate),
        (None, "no id"),
        (1, None),
        (2, None),
    ]
    rows += [(3, "b"), (3, "a")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "size", "leads", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[i] for i in (0, 4, 5, 7)]
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
