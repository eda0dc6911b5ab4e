"""Array expressions missing from Spark SQL, composed from its built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an integer array. The identity element of ``combine`` must be 0.

    Appending to an array copies it, so the scan runs in blocks; a single fold would take quadratic time.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        carries = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        carries = F.slice(carries, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                carries,
                lambda block, carry: F.slice(scan(block, carry), 2, _SCAN_BLOCK_SIZE),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)
