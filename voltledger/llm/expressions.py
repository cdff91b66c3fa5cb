"""Array expressions shared by the pure Spark SQL operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element that a lambda visits.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            array(initial),
            lambda acc, value: array_append(acc, element_at(acc, -1) + value),
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(transform(blocks, total), lit(0)),
            lambda offsets: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK),
                )
            ),
        )

    block_starts = sequence(lit(1), size(values), lit(_SCAN_BLOCK))
    return let(
        transform(block_starts, lambda start: F.slice(values, start, _SCAN_BLOCK)),
        scan_blocks,
    )
