"""Parquet folders bucketed by a join key, so that joins on that key avoid shuffling them.

Spark stores bucketing metadata only in its catalog, so a folder is temporarily registered as a
uniquely named external table while it is written or opened. Dropping the table keeps the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tableprep.functions.sql import quoted
from tableprep.sources.locations import Location, unique_suffix


class BucketSpec(NamedTuple):
    """The bucketing key and the number of hash buckets."""

    key: str
    n: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the key so that each partition holds one bucket."""
        return df.repartition(self.n, quoted(self.key))

    def write(self, df: DataFrame, folder: Location) -> None:
        """Write bucketed Parquet.

        Each task writes one file per bucket it holds, so repartition with :meth:`deal` first.
        """
        with _temp_table_name(df.sparkSession) as table_name:
            writer = df.write.format("parquet").bucketBy(self.n, self.key)
            writer.saveAsTable(table_name, path=folder.qualified)

    def read(self, folder: Location, schema: T.StructType) -> DataFrame:
        """Read the folder as a bucketed table, so Spark knows it is hash-partitioned by the key."""
        with _temp_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({quoted(self.key)}) INTO {self.n} BUCKETS LOCATION :folder",
                {"folder": folder.qualified},
            )
            return folder.spark.table(table_name)

    def touched_by(self, keys_df: DataFrame, scan_df: DataFrame) -> DataFrame:
        """Prune a scan of bucketed files to the buckets that could contain any of the keys."""
        bucket = F.pmod(F.hash(quoted(self.key)), self.n)
        bucket_ids = ", ".join(
            str(i) for (i,) in keys_df.select(bucket).distinct().collect()
        )
        file_bucket_id = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]'))"
        return scan_df.filter(f"{file_bucket_id} IN ({bucket_ids or 'NULL'})")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tableprep_{unique_suffix()}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
