from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastekin.llm.mixing import fit_budget, mix_sources, nearest_subset_sum, plan_mix
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import settings


def make_sized_documents(spark, sizes_by_source, num_partitions=3):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(pairs)
    ]
    return documents(spark, rows, num_partitions)


def selected_by_source(plan):
    totals = Counter()
    for row in plan:
        totals[row.source] += row.size * row.copies
    return totals


@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 150),
)
def test_nearest_subset_sum_matches_brute_force_optimum(counts_by_size, budget):
    sizes = np.array(list(counts_by_size), int)
    available = np.array(list(counts_by_size.values()), int)
    selected = nearest_subset_sum(sizes, available, budget, np.random.default_rng(0))
    candidates = product(*(range(count + 1) for count in available))
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )
    assert ((0 <= selected) & (selected <= available)).all()


def test_meets_large_budget_exactly_and_samples_lengths_uniformly():
    sizes = np.arange(1, 2001)
    available = np.full(2000, 1_000_000)
    budget = int(sizes @ available) // 3
    selected = fit_budget(sizes, available, budget, 65_536, np.random.default_rng(0))
    assert sizes @ selected == budget
    assert selected / available == pytest.approx(1 / 3, abs=0.02)


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    # In code point order the weights are B 5, a 2, é 1 and null 5.
    sources = {"a": [20] * 3, None: list(range(1, 20)), "B": [4, 6], "é": [1, 3] * 185}
    plan = plan_mix(make_sized_documents(spark, sources), (5, 2, 1)).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 30, "a": 180, None: 570, "é": 220})
    assert selected_by_source(plan) == {
        source: round(target) for source, target in targets.items()
    }
    assert max(row.copies for row in plan) == 3


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    sources = {"hot": [7] * 600, "other": range(1, 40)}
    weights = {"hot": 1, "other": 1}

    def get_copy_counts(num_partitions, seed):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            plan_df = plan_mix(
                make_sized_documents(spark, sources, num_partitions),
                weights,
                share=0.5,
                seed=seed,
            )
            return {row.doc_id: row.copies for row in plan_df.collect()}

    baseline = get_copy_counts(1, seed=0)
    assert baseline == get_copy_counts(9, seed=0) != get_copy_counts(1, seed=1)


def test_mix_upsamples_rows_unchanged_and_handles_edge_cases(spark):
    rows = [(None, "a b", None, "x"), *[(1, "c", None, "x")] * 2, (2, None, None, "x")]
    docs_df = documents(spark, [*rows, (3, "w " * 100_000, None, "unlisted")])
    docs_df = with_clashing_columns(docs_df, "size", "copies", "draw")
    mixed_df = mix_sources(docs_df, {"x": 1})
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 3, 1: 6}
    assert plan_mix(docs_df.limit(0), [1]).select("size", "copies").collect() == []
