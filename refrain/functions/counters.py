"""Parse and validate the eight counters in a statistics record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from refrain.functions.json_values import parse_object
from refrain.functions.lists import evaluate_once
from refrain.schemas import COUNTER_COLUMNS

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def extract_counter_variants(stats: Column | str) -> Column:
    """Extract the eight raw counter values as an array of variants in column order.

    Variants distinguish the number 12.9 from the string "12.9", and JSON null from a missing key.
    """
    record = parse_object(
        stats, ", ".join(f"`{key}` variant" for key in COUNTER_COLUMNS)
    )
    return evaluate_once(
        record, lambda fields: F.array(*[fields[key] for key in COUNTER_COLUMNS])
    )


def parse_counters(stats: Column | str) -> Column:
    """Parse the eight counters into an array of bigints, or null if the record or any counter is malformed.

    Numbers are truncated toward zero, integer strings are cast, and JSON null stays null.
    """
    return evaluate_once(
        extract_counter_variants(stats),
        lambda values: F.when(
            F.forall(values, is_valid_counter), values.try_cast("array<bigint>")
        ),
    )


def is_valid_counter(value: Column) -> Column:
    """Check whether a variant is JSON null, or a number or integer string within the bigint range."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "BIGINT", True)
        .when(value.try_cast("bigint").isNull(), F.is_variant_null(value))
        .when(variant_type == "STRING", value.cast("string").rlike(_INTEGER_PATTERN))
        .when(variant_type == "DOUBLE", value.cast("double") < 2.0**63)
        .otherwise(variant_type.startswith("DECIMAL"))
    )
