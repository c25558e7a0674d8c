"""Parquet tables bucketed by user and registered in the Spark catalog."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketedTable:
    """A table with one file per user bucket, sorted by user and ``order``.

    Windows, aggregations and joins by user need no shuffle. A filter on a single user reads one
    file, where the sort order lets Parquet skip nearly all other data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]
    buckets: int

    @property
    def name(self) -> str:
        """The table's catalog name, derived from its path."""
        return f"vitalframe_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    def write(self, rows: DataFrame) -> None:
        """Write ``rows`` with one task per bucket. The folder must not already exist."""
        repartitioned_df = rows.selectExpr(*self.schema.names).repartition(
            self.buckets, "user_id"
        )
        writer = repartitioned_df.write.bucketBy(self.buckets, "user_id").sortBy(
            "user_id", *self.order
        )
        writer.saveAsTable(self.name, format="parquet", path=self.path)

    def read(self) -> DataFrame:
        """Read the table, registering it and its bucket spec in the catalog if needed."""
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet
                    CLUSTERED BY (user_id) SORTED BY (user_id, {", ".join(self.order)})
                    INTO {self.buckets} BUCKETS LOCATION :path""",
                {"path": self.path},
            )
        return self.spark.table(self.name)
