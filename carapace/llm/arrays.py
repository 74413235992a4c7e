"""Column helpers for arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even where ``body`` uses it inside a lambda.

    An expression or column named inside a lambda may be computed anew for
    every element; the variable of a lambda never is.
    """
    return F.element_at(F.transform(F.array(value), lambda x: body(x)), 1)


def _running(values: Column) -> Column:
    return F.aggregate(
        values,
        F.array().cast("array<bigint>"),
        lambda sums, x: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0).cast("bigint")) + x)),
    )


def running_total(values: Column) -> Column:
    """Inclusive prefix sums of an array of numbers, as longs.

    Works in blocks of about the square root of the length, because appending
    to one long array would copy it at every step.
    """
    size = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    n_blocks = F.ceil(F.size(values) / size).cast("int")
    starts = F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda k: _running(F.slice(values, k * size + 1, size)))

    def joined(blocks: Column) -> Column:
        before = _running(F.transform(blocks, lambda b: F.element_at(b, -1)))
        pairs = F.arrays_zip(blocks.alias("sums"), before.alias("upto"))
        return F.flatten(
            F.transform(pairs, lambda p: F.transform(p["sums"], lambda x: x + p["upto"] - F.element_at(p["sums"], -1)))
        )

    return let(blocks, joined)
