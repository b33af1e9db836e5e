"""Build Column expressions once per Spark application.

Column expressions refer to columns by name, so a list built for one
DataFrame serves every DataFrame with the same column names.  Building the
larger rule sets expression by expression costs thousands of calls into the
JVM; jobs that use the same rules several times reuse one copy instead.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession


def per_application(builder):
    """Memoize ``builder(*args)`` per running Spark application."""
    cache: dict = {}

    @functools.wraps(builder)
    def wrapper(*args):
        spark = SparkSession.getActiveSession()
        key = (spark.sparkContext.applicationId if spark else None, args)
        if key not in cache:
            cache[key] = builder(*args)
        return cache[key]

    return wrapper
