"""Brute-force reference similarities and scores over (user, item, rating) tuples."""

import math
import random
import statistics
from collections import defaultdict


def build_vectors(ratings):
    vectors = defaultdict(dict)
    for user, item, rating in ratings:
        vectors[user][item] = rating
    return dict(vectors)


def similarity(measure, a, b):
    common = sorted(a.keys() & b.keys())
    if not common:
        return None
    n = len(common)
    xs = [a[key] for key in common]
    ys = [b[key] for key in common]
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values()) or math.inf
    if measure.endswith("pearson"):
        if len(set(xs)) == 1 or len(set(ys)) == 1:
            return None
        return statistics.correlation(xs, ys) * (
            1 if measure == "pearson" else n / (n + 10)
        )
    directed_products = [x * y for x, y in zip(xs, ys) if y > x]
    cosine = math.sumprod(xs, ys) / norm_product
    return {
        "cosine": cosine,
        "directed_cosine": (
            sum(directed_products) / norm_product if directed_products else None
        ),
        "improved_cosine": cosine * n / (len(a) * math.log10(10 + len(b))),
        "cooccurrence": n / math.sqrt(len(a) * len(b)),
        "jaccard": n / len(a.keys() | b.keys()),
    }[measure]


def all_pairs(ratings, measure, min_sim=-math.inf):
    """Return (id, other id, similarity) tuples in both directions."""
    vectors = build_vectors(ratings)
    pairs = [
        (u, v, similarity(measure, vectors[u], vectors[v]))
        for u in vectors
        for v in vectors
    ]
    return [
        (u, v, s)
        for u, v, s in pairs
        if u != v and s is not None and round(s, 9) >= min_sim
    ]


def top(rows, k, places=9):
    """Return the top k (group, id, value, ...) rows per group, each with its rank appended."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)

    def sort_key(row):
        scaled = round(row[2] * 1e9) / 10 ** (9 - places)
        return -math.copysign(math.floor(abs(scaled) + 0.5), scaled), row[1]

    ranked = (
        enumerate(sorted(group, key=sort_key)[:k], 1) for group in groups.values()
    )
    return [(*row, rank) for group in ranked for rank, row in group]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def make_skewed_ratings(seed, values, users=150):
    """Generate ratings with a few hot items, users who rate only those, and duplicate vectors."""
    rng, vectors = random.Random(seed), []
    for _ in range(users):
        if vectors and rng.random() < 0.25:
            vector = dict(rng.choice(vectors[:3]))
            num_tail_items = rng.choice([0, 0, 1])
        else:
            hot_item_probs = enumerate((0.85, 0.5, 0.3))
            vector = {
                item: rng.choice(values)
                for item, p in hot_item_probs
                if rng.random() < p
            }
            num_tail_items = rng.choice([0, 0, 1, 2, 4])
        vector |= {
            item: rng.choice(values)
            for item in rng.sample(range(3, 70), num_tail_items)
        }
        vectors.append(vector)
    rng.shuffle(vectors)
    return [
        (user, *entry)
        for user, vector in enumerate(vectors)
        for entry in vector.items()
    ]
