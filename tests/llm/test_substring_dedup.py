from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastekin.llm import substring_dedup
from tastekin.llm.arrays import lengths_to_offsets
from tastekin.llm.compact_windows import compute_bag_overlaps, compact_windows
from tastekin.llm.key_sums import group_round_robin
from tastekin.llm.substring_dedup import (
    PassageConfig,
    find_repeated_passages,
    remove_passages,
)
from tastekin.llm.words import mix64
from tastekin.session import BROADCAST_LIMIT, default_parallelism
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    ngrams,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 6)
)
def test_each_passage_maps_to_exactly_one_minhash_window(texts, span):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    offsets = lengths_to_offsets([len(text) for text in texts])
    token_hashes = mix64(tokens ^ mix64(np.ones(1, np.uint64)))
    starts = [
        s
        for low, high in zip(offsets, offsets[1:])
        for s in range(low, high - span + 1)
    ]
    windows = compact_windows(tokens, offsets, span, hashes=1).T
    actual = [
        (s, token_hashes[centre])
        for centre, first, last in windows
        for s in range(first, last + 1)
    ]
    assert sorted(actual) == [
        (start, token_hashes[start : start + span].min()) for start in starts
    ]


def test_finds_exact_and_near_duplicate_passage_boundaries(spark):
    passage = random_words(70, "passage")
    short = random_words(49, "short")
    book = random_words(40_000, "book")
    bodies = [
        passage + short,
        passage,
        passage[:35] + ["changed"] + passage[36:],
        passage[:35] + ["added"] + passage[35:],
        passage[:35] + passage[36:],
        [word.upper() for word in passage[10:60]],
        short,
        random_words(60, "twice") * 2,
        book,
        book[5000:35_000],
    ]
    texts = [
        random_words(100, n) + body + random_words(100, 50 + n)
        for n, body in enumerate(bodies)
    ]
    duplicates_df = find_repeated_passages(
        documents(spark, [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2])
    )
    edit_similarity = 41 / 51
    expected = [
        (1, 170, 0, 1.0),
        (2, 170, 0, edit_similarity),
        (3, 171, 0, edit_similarity),
        (4, 169, 0, edit_similarity),
    ]
    expected += [(5, 150, 0, 1.0), (9, 30_100, 8, 1.0)]
    assert_same_rows(
        duplicates_df, [(doc_id, 100, *rest) for doc_id, *rest in expected]
    )


def test_removes_all_exact_duplicates_without_false_positives(spark):
    config = PassageConfig(
        min_words=12, shingle_words=2, similarity=0.8, hashes=2, agreeing=1
    )
    texts = [
        replace_random_words(random_words(60, seed % 2), 8 - seed // 12, seed)
        for seed in range(90)
    ]
    texts += [
        ["la"] * 40,
        ["la"] * 30 + ["di"],
        random_words(200, 5, 2),
        random_words(200, 6, 2),
        texts[0],
    ]
    removed = defaultdict(set)
    for row in find_repeated_passages(
        documents(spark, map(" ".join, texts)), config
    ).collect():
        assert row.source_id < row.doc_id and row.end - row.start >= 12
        removed[row.doc_id].update(range(row.start, row.end))

    retained_doc_ids, seen_bags = defaultdict(set), {}
    for doc_id, words in enumerate(texts):
        bags, duplicate_positions = {
            window: Counter(ngrams(window, 2)) for window in ngrams(words, 12)
        }, set()
        for start, window in enumerate(ngrams(words, 12)):
            positions = set(range(start, start + 12))
            if not positions <= removed[doc_id]:
                retained_doc_ids[window].add(doc_id)
            if positions & removed[doc_id] - duplicate_positions:
                overlaps = (
                    (bags[window] & other).total() for other in seen_bags.values()
                )
                if window in seen_bags or any(overlap >= 10 for overlap in overlaps):
                    duplicate_positions |= positions
        assert removed[doc_id] <= duplicate_positions
        seen_bags |= bags
    assert max(map(len, retained_doc_ids.values())) == 1


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_finds_chained_near_duplicates(spark, limit):
    # Synthetic passages: each copy differs from the previous one by a single word.
    texts, expected = [], []
    for chain in range(20):
        texts.append(random_words(50, f"chain {chain}"))
        for position in (8, 16, 24, 32, 40):
            expected.append((len(texts), 0, 50, len(texts) - 1, 41 / 51))
            texts.append([*texts[-1][:position], "changed", *texts[-1][position + 1 :]])
        expected.append((len(texts), 0, 50, len(texts) - 1, 1.0))
        texts.append(texts[-1])
    with settings(spark, {BROADCAST_LIMIT: limit}):
        actual = find_repeated_passages(
            documents(spark, map(" ".join, texts))
        ).collect()
    assert set(map(tuple, actual)) <= set(expected)
    assert len(actual) >= 0.98 * len(expected)


def test_finds_all_brute_force_matches_in_near_duplicate_clusters(spark):
    config = PassageConfig(min_words=20, shingle_words=2, similarity=0.8, agreeing=1)
    # Synthetic clusters. One has a small vocabulary, so its shingles repeat within a passage.
    texts = [random_words(50, "family"), random_words(50, "repetitive", 6)]
    for i in range(40):
        texts.append(replace_random_words(texts[i], 3, i))
    actual = find_repeated_passages(
        documents(spark, map(" ".join, texts)), config
    ).collect()

    expected, seen_bags = set(), []
    for doc_id, words in enumerate(texts):
        windows = ngrams(ngrams(words, 2), config.span)
        for start, window in enumerate(windows):
            sources = (
                bag for bag in seen_bags if window[0] in bag and window[-1] in bag
            )
            if any(
                (Counter(window) & bag).total() >= config.least_overlap
                for bag in sources
            ):
                expected.update((doc_id, pos) for pos in range(start, start + 20))
        seen_bags += map(Counter, windows)
    assert len(expected) > 1000
    assert expected <= {
        (row.doc_id, pos) for row in actual for pos in range(row.start, row.end)
    }


def test_candidate_search_stops_at_earliest_source_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_compared = substring_dedup._compared
    pair_counts = []

    def spy_compared(unresolved_runs, pairs, *args):
        pair_counts.append(pairs.count())
        return original_compared(unresolved_runs, pairs, *args)

    monkeypatch.setattr(substring_dedup, "_compared", spy_compared)
    # Synthetic single-shingle spam. The first 20 documents have runs too short to be a source.
    short_runs = [["buy"] * 30 + [f"now{n}"] * 30 for n in range(20)]
    spam = [["buy"] * (50 + n) for n in range(10)]
    suffixes = [[f"item{n}", *random_words(60, n + 200)] for n in range(1500)]
    texts = (
        short_runs * 2
        + spam
        + [["buy"] * 50 + suffix for suffix in suffixes]
        + suffixes
    )
    duplicates_df = find_repeated_passages(documents(spark, map(" ".join, texts)))

    sources_df = duplicates_df.filter("doc_id BETWEEN 40 AND 1549").select(
        "doc_id", "start", "source_id"
    )
    assert_same_rows(sources_df, [(doc_id, 0, 40) for doc_id in range(41, 1550)])
    assert sum(pair_counts) < 1500**2 / 4


def test_candidate_join_skips_documents_sharing_only_one_of_two_frequent_phrases(
    spark, monkeypatch
):
    original_expand = substring_dedup.expand
    join_counts = []

    def spy_expand(postings_df, queries_df, row, via, then):
        join_counts.append(
            postings_df.join(queries_df, via).filter("holder < horizon").count()
        )
        return original_expand(postings_df, queries_df, row, via, then)

    monkeypatch.setattr(substring_dedup, "expand", spy_expand)
    # Synthetic boilerplate: every prefix/suffix combination once, plus one near-duplicate.
    prefixes, suffixes = (
        [random_words(25, f"{kind} {n}") for n in range(30)] for kind in "ab"
    )
    texts = [prefix + suffix for prefix in prefixes for suffix in suffixes]
    texts.append([*texts[-1][:24], "changed", *texts[-1][25:]])
    duplicates_df = find_repeated_passages(documents(spark, map(" ".join, texts)))

    assert_same_rows(duplicates_df, [(900, 0, 50, 899, 41 / 51)])
    assert 0 < sum(join_counts) < len(texts)


def test_finds_later_source_with_extra_word(spark):
    # Synthetic chains: the second text replaces a word of the first, and the third deletes another.
    texts = []
    for chain in range(20):
        first = random_words(51, f"chain {chain}")
        second = [*first[:12], "changed", *first[13:]]
        texts += [first, second, second[:30] + second[31:]]
    duplicates_df = find_repeated_passages(
        documents(spark, map(" ".join, texts)), PassageConfig(agreeing=1)
    )

    expected = [(doc_id, 0, 50, doc_id - 1, 41 / 51) for doc_id in range(2, 60, 3)]
    assert_same_rows(duplicates_df.filter("doc_id % 3 = 2"), expected)


def test_corpus_windows_are_computed_once(spark, monkeypatch):
    token_counter = spark.sparkContext.accumulator(0)

    def spy_compact_windows(tokens, *args):
        token_counter.add(len(tokens))
        return compact_windows(tokens, *args)

    monkeypatch.setattr(substring_dedup, "compact_windows", spy_compact_windows)
    texts = [" ".join(random_words(1004, seed)) for seed in range(5)]
    assert find_repeated_passages(documents(spark, texts)).collect() == []
    assert token_counter.value == 5 * 1000


def test_group_round_robin_batches_groups_and_uses_all_cores(spark):
    def count_partitions(num_groups):
        grouped = group_round_robin(
            spark.range(num_groups).selectExpr("int(id) AS n"), "n", num_groups, turns=6
        )
        return grouped.count().selectExpr("spark_partition_id()").distinct().count()

    assert count_partitions(12 * default_parallelism(spark)) == 2 * default_parallelism(
        spark
    )
    assert count_partitions(default_parallelism(spark)) == default_parallelism(spark)


@given(st.data(), st.integers(1, 6))
def test_sliding_overlaps_match_multiset_intersections(data, span):
    tokens, source = (
        data.draw(st.lists(st.integers(0, 4), min_size=span)) for _ in range(2)
    )
    expected = [
        max((Counter(bag) & Counter(other)).total() for other in ngrams(source, span))
        * (bag[0] in source and bag[-1] in source)
        for bag in ngrams(tokens, span)
    ]
    actual = compute_bag_overlaps(
        np.array(tokens), np.array(source), np.ones(len(expected), bool), span, 1
    )
    assert actual.tolist() == expected


def test_remove_passages_preserves_first_occurrences_and_all_rows(spark):
    passage = " ".join(random_words(55, 1))
    duplicate_text = f"  Intro,\n{passage}\tmiddle {passage} end "
    rows = [
        (1, passage),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, passage),
        (None, passage),
        (4, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "start", "cuts", "words", "id"
    )
    cleaned_df = remove_passages(docs_df, find_repeated_passages(docs_df))
    expected = [rows[0], *[(2, "  Intro,\nmiddle end ")] * 2, (3, ""), *rows[4:]]
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_duplicates(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
