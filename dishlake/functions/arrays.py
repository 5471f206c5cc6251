"""Array column expressions that remain efficient on large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    element_at,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
)

from dishlake.functions.evaluation import let

_SCAN_BLOCK = 64


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an int array, starting with an initial zero.

    Appending to an array copies it, so the scan runs in small blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_blocks(values: Column) -> Column:
        def get_block(offset: Column) -> Column:
            length = least(size(values) - offset, lit(_SCAN_BLOCK))
            return transform(index_range(length), lambda i: get(values, offset + i))

        return transform(sequence(lit(0), size(values), lit(_SCAN_BLOCK)), get_block)

    def scan_blocks(blocks: Column) -> Column:
        def scan_with_carry(carries: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(scan(block, get(carries, i)), 2, _SCAN_BLOCK),
            )

        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return concat(
            array(lit(0)), flatten(let(scan(totals, lit(0)), scan_with_carry))
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def joined_range(parts: Column, start: Column, end: Column) -> Column:
    """Concatenate the strings in ``parts[start:end]``."""
    return array_join(
        transform(index_range(end - start), lambda i: get(parts, start + i)), ""
    )
