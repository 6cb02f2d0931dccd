"""Naive reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import ngrams, split_words


def shingle_set(text, n):
    words = split_words(text)
    return set(ngrams(words, min(n, len(words)))) if words else set()


def all_links(sets, threshold):
    pairs = (
        (i, j, a, b) for (i, a), (j, b) in combinations(enumerate(sets), 2) if a & b
    )
    scored = ((i, j, Fraction(len(a & b), len(a | b))) for i, j, a, b in pairs)
    return [
        (i, j, float(sim)) for i, j, sim in scored if sim >= Fraction(str(threshold))
    ]


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def top_k_matches(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        candidates = ((i, vector) for i, vector in vectors if i != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def identifier_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


class PassageIndex:
    """Inverted shingle index for detecting near-duplicate passages.

    A 46-shingle passage matches if its multiset Jaccard similarity to any 46 consecutive
    shingles of an indexed text is at least 0.8.
    """

    SPAN, LEAST_OVERLAP = 46, 41

    def __init__(self):
        self._texts, self._places = [], defaultdict(list)

    def add(self, shingles):
        for pos, shingle in enumerate(shingles):
            self._places[shingle].append((len(self._texts), pos))
        self._texts.append(shingles)

    def resemble(self, passage):
        indexed_shingles = [shingle for shingle in passage if shingle in self._places]
        if len(passage) < self.SPAN or len(indexed_shingles) < self.LEAST_OVERLAP:
            return False
        prefix = indexed_shingles[: self.SPAN - self.LEAST_OVERLAP + 1]
        postings = (posting for shingle in prefix for posting in self._places[shingle])
        starts = {
            (n, max(pos - offset, 0))
            for n, pos in postings
            for offset in range(self.SPAN)
        }
        counts = Counter(passage)
        windows = (self._texts[n][pos : pos + self.SPAN] for n, pos in starts)
        return any(
            (counts & Counter(window)).total() >= self.LEAST_OVERLAP
            for window in windows
        )
