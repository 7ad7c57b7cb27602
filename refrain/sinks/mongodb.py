"""A MongoDB store. Requires the MongoDB Spark connector, version 10 or later, on the classpath."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refrain.endpoint import Endpoint
from refrain.operators.groups import last_per_key
from refrain.schemas import Schema, as_struct
from refrain.sinks.catalog import validate_sink_schema


class MongoCollection:
    """A collection that upserts documents by key. Without keys, rows are inserted."""

    def __init__(
        self,
        spark: SparkSession,
        location: Endpoint,
        schema: Schema,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.schema = validate_sink_schema(as_struct(schema))

    @property
    def write_options(self) -> dict[str, object]:
        if not self.keys:
            return {**self.location.options, "operationType": "insert"}
        return {
            **self.location.options,
            "operationType": "replace",
            "idFieldList": ",".join(self.keys),
        }

    def upsert(
        self, df: DataFrame, token: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Upsert the row with the highest ``order`` per key. Replacement is idempotent, so ``token`` is unused."""
        if self.keys and order:
            df = last_per_key(df, self.keys, order)
        df.select(*self.schema.names).write.save(
            format=self.location.format, mode="append", **self.write_options
        )

    def read(self) -> DataFrame:
        return self.location.read(self.spark, self.schema)

    def declare(self, name: str, recreate: bool = False) -> None:
        """Register the collection as the temporary view ``name``."""
        if recreate or not self.spark.catalog.tableExists(name):
            self.read().createOrReplaceTempView(name)
