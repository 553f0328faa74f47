"""Let-binding for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a ``when``, Spark would recompute it per reference."""
    return F.get(F.transform(F.array(value), func), 0)
