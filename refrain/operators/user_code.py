"""Extension points for user-defined mappings, functions, service clients and accumulators."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, groupby
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from refrain.operators.ordered import SLICE, with_quantile_slices
from refrain.operators.windows import WINDOW_GROUP_KEYS, TWENTY_SECONDS, TumblingWindows
from refrain.schemas import Schema, as_struct

# Takes the records and returns an expression for each output field: a dict of columns or a struct column.
RecordMapping = Callable[[DataFrame], Mapping[str, Column] | Column]

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TypedMapping:
    """A user-defined mapping and its output ``schema``."""

    fields: RecordMapping
    schema: Schema

    def replace(self, records: DataFrame, *keep_columns: Column | str) -> DataFrame:
        """Apply the mapping and select only its output fields and ``keep_columns``."""
        return records.select(
            *_cast_to_schema(self.fields(records), self.schema), *keep_columns
        )

    def overlay(self, records: DataFrame) -> DataFrame:
        """Add or overwrite the mapped fields, preserving other columns such as timestamps and offsets."""
        mapped_names = as_struct(self.schema).names
        return self.replace(
            records, *(name for name in records.columns if name not in mapped_names)
        )


def apply_mapping(
    records: DataFrame,
    mapping: RecordMapping | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Map each record to the output ``schema``. Return the input unchanged if ``mapping`` or ``schema`` is None."""
    if mapping is None or schema is None:
        return records
    return TypedMapping(mapping, schema).replace(records)


def make_arrow_udf(
    func: Callable[[Any], Any], output_type: DataType | str
) -> Callable[[Column | str], Column]:
    """Wrap a pure, single-argument Python function as an Arrow UDF for batch and streaming queries.

    Only the input column is sent to Python, in Arrow batches. For non-nested types, the function runs once per
    distinct value in a batch. A struct is passed as a dict; a struct result may be a tuple or a dict.
    """
    spark_type = (
        DataType.fromDDL(output_type) if isinstance(output_type, str) else output_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array(map(func, values.to_pylist()), arrow_type)
        encoded = values.dictionary_encode(null_encoding="encode")
        return pa.array(
            map(func, _to_python_list(encoded.dictionary)), arrow_type
        ).take(encoded.indices)

    return F.arrow_udf(apply, spark_type)


class ServiceClient(Protocol):
    """A client for an external service that takes no lookup key. It may also have a ``close`` method."""

    def get(self) -> Mapping[str, Any]: ...


def with_service_response(
    df: DataFrame, client_factory: Callable[[], ServiceClient], response_schema: Schema
) -> DataFrame:
    """Add the fields of a service response to every row.

    Each task opens one client and makes one request per Arrow batch. The rows themselves stay in the JVM.
    """
    spark_type = as_struct(response_schema)
    arrow_type = to_arrow_type(spark_type)

    def fetch_responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = client_factory()
        try:
            for batch in batches:
                yield pa.repeat(pa.scalar(dict(client.get()), arrow_type), len(batch))
        finally:
            if hasattr(client, "close"):
                client.close()

    response = F.arrow_udf(fetch_responses, spark_type).asNondeterministic()(
        F.lit(True)
    )
    return df.withColumn("_answer", response).select("*", "_answer.*").drop("_answer")


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group's rows sorted by ``order``, and prepend the group keys to its results.

    Spark sorts, spilling as needed, and ``func`` receives an iterator of named tuples of ``columns``. Unlike
    with ``applyInPandas``, no group is ever materialized in memory.
    """
    output_schema = StructType([*df.select(*keys).schema, *as_struct(schema)])
    arrow_schema = to_arrow_schema(output_schema)
    key_count = len(keys)
    input_columns = list(dict.fromkeys([*keys, *columns]))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", input_columns, rename=True)
        rows = chain.from_iterable(
            zip(*map(_to_python_list, batch.columns)) for batch in batches
        )
        grouped = groupby(map(record_type._make, rows), key=lambda row: row[:key_count])
        results = ((*key, *result) for key, group in grouped for result in func(group))
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)

    sorted_df = (
        df.repartition(*keys).sortWithinPartitions(*keys, *order).select(*input_columns)
    )
    return sorted_df.mapInArrow(process_partition, output_schema)


@dataclass(frozen=True)
class Accumulator:
    """A user-defined, order-sensitive aggregate.

    ``start`` creates the initial state, a tuple of ``state_type``. ``add`` takes the state and an event, a named
    tuple of the ``inputs``, and returns the next state. ``finish`` maps the final states to ``result_type``.
    ``merge`` combines the states of two consecutive runs of events. If provided, large groups are split into
    slices and aggregated in parallel.
    """

    inputs: Sequence[str]
    state_type: Schema
    result_type: Schema
    start: Callable[[], tuple]
    add: Callable[[tuple, Any], tuple]
    finish: RecordMapping
    merge: Callable[[tuple, tuple], tuple] | None = None


def accumulate_windows(
    events: DataFrame,
    accumulator: Accumulator,
    order: Sequence[str],
    windows: TumblingWindows = TWENTY_SECONDS,
) -> DataFrame:
    """Apply the accumulator to events sorted by ``order``, returning one row per hash and window.

    An order-independent aggregate is cheaper as a column passed to ``TumblingWindows.aggregate``.
    """
    state_type = as_struct(accumulator.state_type)
    state_size = len(state_type)

    def fold_events(group: Iterator[tuple]) -> Iterator[tuple]:
        yield reduce(accumulator.add, group, accumulator.start())

    def merge_states(slices: Iterator[tuple]) -> Iterator[tuple]:
        yield reduce(accumulator.merge, (row[-state_size:] for row in slices))

    keys = ["tweet_hash", "window_us"]
    windowed = events.withColumn("window_us", F.unix_micros(windows.start()))
    if accumulator.merge is None:
        states = map_sorted_groups(
            windowed, keys, order, accumulator.inputs, fold_events, state_type
        )
    else:
        sliced = with_quantile_slices(windowed, *order[:2])
        partial_states = map_sorted_groups(
            sliced, [*keys, SLICE], order, accumulator.inputs, fold_events, state_type
        )
        states = map_sorted_groups(
            partial_states, keys, [SLICE], state_type.names, merge_states, state_type
        )
    states = states.withColumn("window_start", F.timestamp_micros("window_us"))
    return states.select(
        *WINDOW_GROUP_KEYS,
        *_cast_to_schema(accumulator.finish(states), accumulator.result_type),
    )


def _cast_to_schema(
    fields: Mapping[str, Column] | Column, schema: Schema
) -> list[Column]:
    return [
        fields[field.name].cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]


def _to_python_list(column: pa.Array) -> list:
    """Like ``to_pylist``, but much faster for columns that convert losslessly to NumPy."""
    if (
        pa.types.is_string(column.type)
        or pa.types.is_integer(column.type)
        and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
