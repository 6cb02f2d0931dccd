"""Job registry."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastekin.plans import (
    crawling,
    estimates,
    evaluations,
    extraction,
    films,
    learning,
    loading,
    networks,
    products,
    recommendations,
    similarities,
    variants,
)
from tastekin.streaming import crawl as crawl_streams
from tastekin.streaming import movies as movie_streams
from tastekin.streaming import products as product_streams

_MODULES = (
    recommendations,
    variants,
    similarities,
    products,
    loading,
    extraction,
    crawling,
    films,
    evaluations,
    networks,
    estimates,
    learning,
    movie_streams,
    product_streams,
    crawl_streams,
)

#: Public functions defined in these modules whose first parameters are ``spark, data``, by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
}
