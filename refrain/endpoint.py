"""Source and sink endpoint configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from refrain.schemas import Schema


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source format, its options and, for file-based formats, a path."""

    format: str
    path: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the endpoint's current contents as a batch DataFrame."""
        return spark.read.load(self.path, self.format, schema, **self.options)

    def stream(
        self, spark: SparkSession, schema: Schema | None = None, **defaults: object
    ) -> DataFrame:
        """Read the endpoint as a streaming DataFrame. Endpoint options override ``defaults``."""
        return spark.readStream.load(
            self.path, self.format, schema, **{**defaults, **self.options}
        )
