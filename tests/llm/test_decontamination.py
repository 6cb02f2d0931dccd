import pytest

from tastekin.llm import decontamination
from tastekin.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tastekin.session import BROADCAST_LIMIT
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    ngrams,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, settings

# Synthetic benchmark questions written for these tests.
QUESTION_TEMPLATE = (
    "{0} walks {x} {u} to the market and meets {1} there. Later {2} walks {y} {v} back home while"
    " {3} takes the bus. How far did {4} walk in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Bo", "Ann", "Bo", "Ann", x=3, y=4, u="km", v="km"
)
CATS = "Tom has got 3 cats. Ann has got 4 cats. Bob has got 5 cats. Sue has got 6 cats."
BENCHMARK_ITEMS = [
    (0, ORIGINAL_QUESTION),
    (1, CATS),
    (2, "why is the sky blue?"),
    (3, "1 2 3 4 5 6 7 8 9 or so"),
]
BENCHMARK_SCHEMA = "item_id bigint, text string"

CASES = {
    "verbatim": (f"so they asked: {ORIGINAL_QUESTION} and nobody knew", (0, 1.0, 0)),
    "lower case": (ORIGINAL_QUESTION.lower(), (0, 1.0, 0)),
    "upper case and other spacing": (
        ORIGINAL_QUESTION.upper().replace(" ", " -\n"),
        (0, 1.0, 0),
    ),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Éva", "Li", "Éva", "Li", "Éva", x="1,200.5", y="six", u="feet", v="feet"
        ),
        (0, 1.0, 5),
    ),
    "slots filled at random": (
        QUESTION_TEMPLATE.format(
            "Al", "Bea", "Cy", "Di", "Ed", x=1, y=2, u="kg", v="hours"
        ),
        None,
    ),
    "an item that repeats itself": (CATS, (1, 1.0, 0)),
    "a short item": ("and why is the sky blue then", (2, 1.0, 0)),
    "a table of numbers": ("9 8 7 6 5 4 3 2 1 or so", None),
    "one phrase only": ("she walks 3 km to the market and meets nobody", None),
}


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_detects_item_variants_without_false_positives(spark, jvm_only, limit):
    docs_df = documents(spark, [text for text, _ in CASES.values()] + EDGE_CASE_TEXTS)
    benchmark_df = make_df(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (4, None), (5, "")],
        BENCHMARK_SCHEMA,
    )
    with settings(spark, {BROADCAST_LIMIT: limit}):
        matches_df = find_contamination(docs_df, benchmark_df)
    case_names = list(CASES)
    rows = matches_df.collect()
    actual = [
        (case_names[r.doc_id], (r.item_id, r.coverage, r.changed_slots)) for r in rows
    ]
    assert sorted(actual) == sorted(
        (name, hit) for name, (_, hit) in CASES.items() if hit
    )


@pytest.mark.parametrize(
    "min_quoted", [1000, 13], ids=["by share alone", "with quotes"]
)
def test_coverage_matches_naive_ngram_overlap(spark, min_quoted):
    items = [random_words(20 + 3 * seed, seed) for seed in range(12)]
    texts = [
        random_words(30, 100 + n)
        + replace_random_words(items[n % 12], n % 4, n)[n % 5 :]
        + random_words(30, 200 + n)
        for n in range(60)
    ]
    texts.append(random_words(100_000, 99) + items[0])
    expected = []
    for doc_id, words in enumerate(texts):
        doc_ngrams = set(ngrams(words, 8))
        for item_id, item in enumerate(items):
            starts = [
                start
                for start, ngram in enumerate(ngrams(item, 8))
                if ngram in doc_ngrams
            ]
            num_covered = len({start + i for start in starts for i in range(8)})
            coverage = num_covered / len(item)
            expected += [(doc_id, item_id, coverage)] * (
                coverage >= 0.6 or num_covered >= min_quoted
            )
    benchmark_df = make_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    docs_df = documents(spark, map(" ".join, texts))
    matches_df = find_contamination(
        docs_df, benchmark_df, MatchConfig(min_coverage=0.6, min_quoted=min_quoted)
    )
    assert 30 < len(expected) < 61
    assert_same_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)


def test_shared_instruction_counts_toward_coverage_but_adds_no_candidates(
    spark, monkeypatch
):
    def spy_matches(hits, max_drift):
        candidates.update(hits.select("doc_id", "item_id").collect())
        return original_matches(hits, max_drift)

    original_matches = decontamination._matches
    candidates = set()
    instruction = random_words(12, "instruction")
    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    items = [" ".join(instruction + random_words(20 if i else 4, i)) for i in range(30)]
    docs_df = documents(spark, [" ".join(instruction), items[7]])
    matches_df = find_contamination(
        docs_df, make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    )

    expected = [(0, 0, 0.75), (1, 0, 0.75), (1, 7, 1.0)]
    assert_same_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)
    assert candidates == {row[:2] for row in expected}


def test_flags_excerpt_of_long_item_but_not_shared_instruction(spark):
    instruction = random_words(30, "instruction")
    items = [instruction + random_words(300, seed) for seed in range(20)]
    texts = [
        items[3][100:113],
        items[3][100:112],
        items[3][:32],
        random_words(9, "x") + items[5][200:260],
    ]
    benchmark_df = make_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "quoted"), [(0, 3, 13), (3, 5, 60)]
    )


def test_quote_matches_every_item_sharing_the_passage(spark, jvm_only):
    passage, preface, phrase, task = (
        random_words(size, f"shared {size}") for size in (300, 60, 20, 40)
    )
    groups = [
        [passage + random_words(10, i) for i in range(17)],
        [preface + random_words(100, 20 + i) for i in range(17)],
        [["Ann", *phrase, *random_words(100, 40 + i)] for i in range(9)],
        [[*task, str(i)] for i in range(17)],
    ]
    quotes = [passage[100:200], preface[20:33], phrase[:15], task[5:18], preface[20:32]]
    items = [
        (100 * doc_id + i, " ".join(words))
        for doc_id, group in enumerate(groups)
        for i, words in enumerate(group)
    ]
    docs_df = documents(spark, map(" ".join, quotes))
    matches_df = find_contamination(docs_df, make_df(spark, items, BENCHMARK_SCHEMA))
    expected = [
        (item_id // 100, item_id, len(quotes[item_id // 100])) for item_id, _ in items
    ]
    assert_same_rows(matches_df.select("doc_id", "item_id", "quoted"), expected)


def test_matches_mostly_numeric_items_by_value(spark, jvm_only):
    # Synthetic questions.
    sum_item = "What is 1234 + 5678?"
    sort_item = "Sort 83, 12, 907, 44, 5, 61, 230, 18, 77 ascending"
    mean_item, mean_variant = (
        f"find the mean of these values {list(range(n, n + 40))}" for n in (0, 50)
    )
    texts = [
        f"so {sum_item} then",
        sort_item,
        sort_item.upper(),
        mean_item,
        mean_variant,
    ]
    texts += ["What is 1 + 2?", "Sort 9, 8, 7, 6, 5, 4, 3, 2, 1 ascending"]
    benchmark_df = make_df(
        spark, list(enumerate([sum_item, sort_item, mean_item])), BENCHMARK_SCHEMA
    )
    matches_df = find_contamination(documents(spark, texts), benchmark_df)
    expected = [(0, 0, 1.0), (1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, 2, 1.0)]
    assert_same_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (None, ORIGINAL_QUESTION),
        (None, "clean"),
        (1, CATS),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "row_key", "item_id", "window"
    )
    clean_df = drop_contaminated(
        docs_df,
        make_df(spark, [(None, ORIGINAL_QUESTION), (7, CATS)], BENCHMARK_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [rows[i] for i in (1, 3, 4, 5)])
    assert drop_contaminated(
        docs_df, make_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(rows)
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
