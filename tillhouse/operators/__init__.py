"""The shop's business rules as DataFrame transformations.

Each operator processes a batch of requests and returns the same results as sequential processing would.
Operators never modify tables. They return new and updated rows for ``tillhouse.jobs`` to commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.shop import Shop

# An operator that takes a shop and a DataFrame of requests and returns a validation result for each request.
Rules = Callable[[Shop, DataFrame], DataFrame]
