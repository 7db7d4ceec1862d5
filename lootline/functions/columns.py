"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    explode,
    size,
    when,
)

WIDE_DECIMAL_TYPE = "decimal(38,0)"
_MAX_BIGINT = 2**63 - 1


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so predicate pushdown does not re-evaluate it in a downstream filter."""
    return explode(array(expr))


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicates."""
    return size(array_distinct(values)) < size(values)


def keep_last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(has_duplicates(keys), deduplicated).otherwise(entries)


def to_wide_decimal(column: Column | str) -> Column:
    """Cast a bigint to a decimal wide enough to sum without overflow."""
    return (col(column) if isinstance(column, str) else column).cast(WIDE_DECIMAL_TYPE)


def clamp_to_bigint(column: Column) -> Column:
    """Cast a :func:`to_wide_decimal` value to bigint, clamping out-of-range values and preserving nulls."""
    return (
        when(column > _MAX_BIGINT, _MAX_BIGINT)
        .when(column < ~_MAX_BIGINT, ~_MAX_BIGINT)
        .otherwise(column.try_cast("bigint"))
    )


def saturating_sum(column: Column | str) -> Column:
    """Sum a column exactly, then clamp the total to the bigint range."""
    return clamp_to_bigint(F.sum(to_wide_decimal(column)))
