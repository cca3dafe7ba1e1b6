"""Reuse of column expressions within one Spark context.

Building an expression tree from Python costs one JVM call per node; the
cleaning projections have hundreds of nodes and are identical every time they
are used. Column objects are immutable, unresolved trees, so they can be built
once per active Spark context and shared by every DataFrame that needs them.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(build):
    """Cache ``build()``'s result for the currently active Spark context."""
    cache: dict[int, object] = {}

    @functools.wraps(build)
    def wrapper():
        sc = SparkContext._active_spark_context
        key = id(sc) if sc is not None else 0
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return wrapper
