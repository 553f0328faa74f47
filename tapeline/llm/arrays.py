"""Array expressions that Spark lacks, implemented to avoid quadratic time on long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.binding import bind_once


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of an integer array, starting from 0, with the overall total appended.

    Uses blocks of about sqrt(n) elements: each result combines the preceding block totals with a prefix of its own block.
    """

    def fold(elements: Column) -> Column:
        return F.aggregate(elements, F.lit(0), combine)

    def scan(array: Column) -> Column:
        block_size = F.sqrt(F.size(array)).cast("int") + 1

        def fold_prefix(totals: Column, index: Column) -> Column:
            offset = index % block_size
            preceding_totals = F.slice(totals, 1, (index / block_size).cast("int"))
            return combine(
                fold(preceding_totals), fold(F.slice(array, index - offset + 1, offset))
            )

        block_totals = F.transform(
            index_range(block_size),
            lambda block: fold(F.slice(array, block * block_size + 1, block_size)),
        )
        return bind_once(
            block_totals,
            lambda totals: F.transform(
                index_range(F.size(array) + 1), lambda i: fold_prefix(totals, i)
            ),
        )

    return bind_once(values, scan)


def filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose ``key`` occurs more than once."""

    def keep_duplicates(array: Column) -> Column:
        def has_same_key(item: Column, index: Column) -> Column:
            return key(item) == key(F.get(array, index))

        return F.filter(
            array, lambda item, i: has_same_key(item, i - 1) | has_same_key(item, i + 1)
        )

    return bind_once(sorted_array, keep_duplicates)
