"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def size_or_zero(items: Column | str) -> Column:
    """Return the array size, including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def first_non_null(items: Column | str) -> Column:
    """Return the first non-null element, or null if there is none."""
    return F.get(F.array_compact(items), 0)


def entries_to_map(entries: Column | str, key_field: str, value_field: str) -> Column:
    """Convert an array of structs to a map, dropping null keys and keeping the last value for duplicate keys."""
    indexed = F.transform(
        entries,
        lambda entry, i: F.struct(
            entry[key_field].alias("key"), i, entry[value_field].alias("value")
        ),
    )
    sorted_by_key = F.sort_array(
        F.filter(indexed, lambda entry: entry["key"].isNotNull())
    )

    def to_deduplicated_map(sorted_entries: Column) -> Column:
        deduped = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )
        return F.map_from_arrays(deduped["key"], deduped["value"])

    return evaluate_once(sorted_by_key, to_deduplicated_map)
