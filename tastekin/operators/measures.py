"""Similarity measures, defined as formulas over pairwise sums and per-vector totals.

A vector is a user's ratings of items, or an item's ratings by users. Its totals cover all of its
entries: ``size`` is the entry count and ``norm`` the Euclidean norm. Pairwise sums cover only the
entries that both vectors share. Names prefixed with ``other_`` refer to the second vector.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np

from tastekin.operators.parcels import LazyColumns, Formula

TOTALS = {"size": "count(*)", "norm": "sqrt(sum(value * value))"}

PAIR_SUMS = {
    "shared": "count(value)",
    "dot": "sum(value * other_value)",
    "uphill": "sum(IF(other_value > value, value * other_value, NULL))",
    "total": "sum(value)",
    "other_total": "sum(other_value)",
    "squares": "sum(value * value)",
    "other_squares": "sum(other_value * other_value)",
}

#: Vectorized per-entry terms of the same sums. ``uphill`` is undefined where ``rises`` sums to 0.
PAIR_TERMS: dict[str, Formula] = {
    "shared": lambda cols: 1.0,
    "dot": lambda cols: cols["value"] * cols["other_value"],
    "uphill": lambda cols: np.where(
        cols["other_value"] > cols["value"], cols["value"] * cols["other_value"], 0
    ),
    "rises": lambda cols: cols["other_value"] > cols["value"],
    "total": lambda cols: cols["value"],
    "other_total": lambda cols: cols["other_value"],
    "squares": lambda cols: cols["value"] * cols["value"],
    "other_squares": lambda cols: cols["other_value"] * cols["other_value"],
}


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity expressed in SQL over the named sums and totals; null where undefined.

    ``appeals`` and ``ceiling`` guide the candidate search on hot keys (see ``crowds``).
    """

    name: str
    formula: str
    sums: tuple[str, ...]
    totals: tuple[str, ...]
    #: Heuristics that rank the vectors sharing a key as candidate neighbours; higher is better.
    appeals: tuple[str, ...]
    #: Upper bound on the formula for a given number of shared entries. Needed only where
    #: sharing one more positive entry may lower the similarity.
    ceiling: str | None = None
    #: Vectorized formula, NaN where undefined. Enables pairing large tables in ``tiles``.
    over_arrays: Formula | None = field(default=None, compare=False)
    #: Whether, for positive values, it is non-decreasing in overlap and non-increasing in totals.
    monotone: bool = False
    #: Whether it is undefined for vectors that share a single entry.
    needs_two: bool = False

    def counting_shared(self) -> SimilarityMeasure:
        """Return a copy of this measure that also reports the number of ``shared`` entries."""
        return replace(self, sums=tuple(dict.fromkeys(("shared", *self.sums))))


_COSINE = "coalesce(try_divide(dot, norm * other_norm), 0D)"
_PEARSON_SUMS = ("shared", "dot", "total", "other_total", "squares", "other_squares")


def _clamp_sql(value: str) -> str:
    return f"greatest(-1D, least(1D, {value}))"


def _pearson_sql() -> str:
    scaled_var = "(shared * squares - total * total)"
    other_scaled_var = "(shared * other_squares - other_total * other_total)"
    # A constant vector such as 10/3, 10/3 gives rounding error rather than a variance of exactly 0.
    has_variance = f"{scaled_var} > 1e-13 * shared * squares AND {other_scaled_var} > 1e-13 * shared * other_squares"
    correlation = f"(shared * dot - total * other_total) / sqrt({scaled_var} * {other_scaled_var})"
    return f"IF({has_variance}, {_clamp_sql(correlation)}, NULL)"


def _pearson_over_arrays() -> Formula:
    def compute_correlation(cols: LazyColumns) -> np.ndarray:
        valid_indices = np.flatnonzero(cols["shared"] > 1)
        result = np.full(len(cols["shared"]), np.nan)
        n, dot, x, y, xx, yy = (cols[name][valid_indices] for name in _PEARSON_SUMS)
        scaled_var = n * xx - x * x
        other_scaled_var = n * yy - y * y
        has_variance = (scaled_var > 1e-13 * n * xx) & (
            other_scaled_var > 1e-13 * n * yy
        )
        correlation = (n * dot - x * y) / np.sqrt(scaled_var * other_scaled_var)
        result[valid_indices] = np.where(has_variance, correlation.clip(-1, 1), np.nan)
        return result

    return compute_correlation


def _divide_by_norms(
    name: str, then: Callable[[np.ndarray, LazyColumns], np.ndarray]
) -> Formula:
    def formula(cols: LazyColumns) -> np.ndarray:
        norm_product = cols["norm"] * cols["other_norm"]
        return then(np.where(norm_product > 0, cols[name] / norm_product, 0), cols)

    return formula


#: The dot product divided by the product of the full vector norms; 0 if either norm is 0.
COSINE = SimilarityMeasure(
    "cosine",
    _clamp_sql(_COSINE),
    ("dot",),
    ("norm",),
    appeals=("unit",),
    over_arrays=_divide_by_norms("dot", lambda cosine, _: cosine.clip(-1, 1)),
    monotone=True,
)

#: Cosine with the dot product restricted to entries where the other vector is strictly higher.
DIRECTED_COSINE = SimilarityMeasure(
    "directed_cosine",
    "IF(norm * other_norm > 0, uphill / (norm * other_norm), uphill)",
    ("uphill",),
    ("norm",),
    appeals=("unit", "ceil(2 * value) + unit"),
    over_arrays=_divide_by_norms(
        "uphill", lambda cosine, cols: np.where(cols["rises"] > 0, cosine, np.nan)
    ),
    monotone=True,
)

#: Cosine scaled by the fraction of the vector that overlaps, and damped for large neighbours.
IMPROVED_COSINE = SimilarityMeasure(
    "improved_cosine",
    f"{_COSINE} * shared / (size * log10(10 + other_size))",
    ("shared", "dot"),
    ("size", "norm"),
    appeals=("unit / log10(10 + size)",),
    ceiling=f"greatest({_COSINE}, 0D) * shared / (size * log10(10 + other_size))",
    over_arrays=_divide_by_norms(
        "dot",
        lambda cosine, cols: cosine
        * cols["shared"]
        / (cols["size"] * np.log10(10 + cols["other_size"])),
    ),
    monotone=True,
)

#: The number of shared entries divided by the geometric mean of both sizes.
COOCCURRENCE = SimilarityMeasure(
    "cooccurrence",
    "shared / sqrt(double(size) * other_size)",
    ("shared",),
    ("size",),
    appeals=("-size",),
    over_arrays=lambda cols: cols["shared"]
    / np.sqrt(cols["size"] * cols["other_size"]),
    monotone=True,
)

#: Intersection over union.
JACCARD = SimilarityMeasure(
    "jaccard",
    "shared / (size + other_size - shared)",
    ("shared",),
    ("size",),
    appeals=("-size",),
    over_arrays=lambda cols: cols["shared"]
    / (cols["size"] + cols["other_size"] - cols["shared"]),
    monotone=True,
)

#: The raw count of shared entries.
OVERLAP = SimilarityMeasure(
    "overlap",
    "double(shared)",
    ("shared",),
    (),
    appeals=("tail",),
    over_arrays=lambda cols: cols["shared"],
    monotone=True,
)

#: The correlation over shared entries; undefined with fewer than two, or with zero variance.
PEARSON = SimilarityMeasure(
    "pearson",
    _pearson_sql(),
    _PEARSON_SUMS,
    (),
    appeals=("tail",),
    ceiling="IF(shared >= 2, 1D, NULL)",
    over_arrays=_pearson_over_arrays(),
    needs_two=True,
)


def regularized_pearson(
    virtual_count: float = 10.0, prior: float = 0.0
) -> SimilarityMeasure:
    """Build a Pearson measure shrunk towards ``prior`` by ``virtual_count`` pseudo-observations."""
    if virtual_count < 0 or not -1 <= prior <= 1:
        raise ValueError(
            "the virtual count must not be negative, and the prior from -1 to 1"
        )
    prior_weight = float(virtual_count)
    prior_term = float(virtual_count * prior)
    pearson = PEARSON.over_arrays

    def apply_shrinkage(correlation: str) -> str:
        return (
            f"({correlation} * shared + {prior_term!r}D) / (shared + {prior_weight!r}D)"
        )

    return replace(
        PEARSON,
        name="regularized_pearson",
        formula=apply_shrinkage(PEARSON.formula),
        ceiling=apply_shrinkage(PEARSON.ceiling),
        over_arrays=lambda cols: (pearson(cols) * cols["shared"] + prior_term)
        / (cols["shared"] + prior_weight),
    )
