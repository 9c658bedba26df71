"""Write bucketed tables that Spark can join without a shuffle."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.operators.frames import rebalance_for_write


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``columns``, with ``count`` buckets per partition."""

    count: int
    columns: tuple[str, ...]
    # Spark only writes buckets to catalog tables, so each write creates a temporary one here.
    database: str

    @property
    def clause(self) -> str:
        """How a catalog table declares the buckets."""
        columns = ", ".join(self.columns)
        return (
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.count} BUCKETS"
        )

    def write(
        self,
        df: DataFrame,
        partition_by: str,
        path: str,
        compression: str | None = None,
    ) -> None:
        """Write to a new path, with one file per bucket and partition, or more if it is skewed."""
        bucketed_df = df.withColumn(
            "_bucket", F.pmod(F.hash(*self.columns), F.lit(self.count))
        )
        writer = (
            rebalance_for_write(bucketed_df, partition_by, "_bucket")
            .drop("_bucket")
            .write
        )
        writer = writer.bucketBy(self.count, *self.columns).sortBy(*self.columns)
        if compression:
            writer = writer.option("compression", compression)
        temp_table = f"{self.database}.write_{uuid.uuid4().hex}"
        try:
            writer.saveAsTable(
                temp_table, "parquet", partitionBy=partition_by, path=path
            )
        finally:
            # The table is external, so dropping it keeps the data files.
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")
