"""Order-independent row digests for detecting changes without storing the rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART_BITS = 21


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to the position of nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` is null' for name in columns)})"
    )


def sum_hashes(hash_column: str) -> Column:
    """Sum a hash column into a digest that is order-independent, counts duplicates, and is additive across groups.

    Hashes are summed in three 21-bit parts to avoid both overflow and per-row decimal arithmetic.
    """
    partial_sums = (
        f"cast(sum(shiftrightunsigned({hash_column}, {shift}) & {2**_PART_BITS - 1}) as decimal(20)) * {2**shift}"
        for shift in range(0, 3 * _PART_BITS, _PART_BITS)
    )
    return F.expr(f"cast({' + '.join(partial_sums)} as decimal(38))")
