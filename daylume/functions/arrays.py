"""Helpers that process array columns without exploding them, such as a file's lines or a spectrum's points."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def array_literal(values: Iterable, data_type: str = "array<double>") -> Column:
    """Build a constant array, possibly nested, from a single literal rather than one per element."""
    return from_json(lit(json.dumps(list(values))), data_type, {"mode": "FAILFAST"})


def array_tail(items: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(items, 2, array_size(items))


def non_null_entries(columns: Mapping[str, Column]) -> Column:
    """Return the non-null values of the named string columns as an array of ``key``/``value`` structs."""
    entries = array(
        *(struct(lit(key), column.alias("value")) for key, column in columns.items())
    )
    return F.filter(
        entries.cast("array<struct<key:string,value:string>>"),
        lambda entry: isnotnull(entry["value"]),
    )


def last_wins(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by ``key``, keeping each key's last entry at its first position.

    Nearly all arrays have no duplicates and need only one hash-based check. The others are sorted once.
    """

    def deduplicate(items: Column) -> Column:
        def select_last_entries(sorted_keys: Column) -> Column:
            def get_run_boundaries(offset: int) -> Column:
                return F.filter(
                    sorted_keys,
                    lambda x, i: ~x["key"].eqNullSafe(
                        get(sorted_keys, i + offset)["key"]
                    ),
                )

            spans = zip_with(
                get_run_boundaries(-1),
                get_run_boundaries(1),
                lambda first, last: array(first["at"], last["at"]),
            )
            return transform(sort_array(spans), lambda span: get(items, span[1]))

        indexed_keys = transform(
            items, lambda x, i: struct(x[key].alias("key"), i.alias("at"))
        )
        has_duplicates = array_size(array_distinct(items[key])) < array_size(items)
        return when(
            has_duplicates, let(sort_array(indexed_keys), select_last_entries)
        ).otherwise(items)

    return let(entries, deduplicate)


def find_missing_ranges(values: Column, first: Column, last: Column) -> Column:
    """Return the ranges of integers from ``first`` to ``last``, inclusive, that are missing from ``values``.

    ``values`` must lie within those bounds but need not be sorted. Each range is a struct of first, last and length.
    """

    def build_gap(lower: Column, upper: Column) -> Column:
        return struct(
            (lower + 1).alias("first"),
            (upper - 1).alias("last"),
            (upper - lower - 1).alias("length"),
        )

    with_sentinels = concat(array(first - 1), sort_array(values), array(last + 1))
    gaps = let(
        with_sentinels, lambda bounds: zip_with(bounds, array_tail(bounds), build_gap)
    )
    return F.filter(gaps, lambda gap: gap["length"] > 0)
