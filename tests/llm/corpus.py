"""Helpers for building small synthetic corpora."""

import random
import re

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

#: Null and empty texts, unusual whitespace, and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one word É é",
    "😀 漢字\x00x\x1fy",
    " a  b \n",
]


def documents(spark, texts, num_partitions=3):
    """Build a DataFrame from texts, numbered from 0, or from ``(doc_id, text, ...)`` rows."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_clashing_columns(docs, *names):
    return docs.selectExpr(
        "*", *(f"'in the way' AS `{name}`" for name in ("row", "a.b", *names))
    )


def random_words(num_words, seed, vocabulary=5000):
    """Generate a list of random words without digits."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bcdfhjnpqr")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def replace_random_words(words, num_edits, seed):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    result, rng = list(words), random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits),
        random_words(num_edits, f"edit {seed}", 30),
    ):
        result[index] = word
    return result


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
