"""Cache large column expressions to avoid rebuilding them."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column expression builder, keyed by the SparkContext and its hashable arguments.

    Every operator in an expression is a JVM call. The scoring and feed rules require thousands of
    these calls, which a streaming query would otherwise repeat in every micro-batch.
    """

    @cache
    def cached_build(spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
