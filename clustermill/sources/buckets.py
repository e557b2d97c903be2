"""Tables bucketed by ``point_id`` so that they can be joined without a shuffle.

All tables in a directory are hashed into the same number of buckets, with one file per bucket,
sorted by id. Spark only reads bucketing metadata from a catalog, so the tables are registered as
external tables in the session catalog. The metadata is also stored alongside the data files, so
later sessions can re-register the tables without a persistent metastore.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.session import persisted
from clustermill.sources.folders import Folder
from clustermill.sources.versioned import VersionedFolder

# Target bucket size in 8-byte values (about 256 MiB). Each bucket is read by a single task.
VALUES_PER_BUCKET = 32 * 1024 * 1024

_N_BUCKETS_FILE = "_buckets"
_SCHEMA_FILE = "_schema"


class BucketedTables:
    """Bucketed tables in a directory initialized by ``create``. Each is replaced atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    @classmethod
    def create(cls, points_df: DataFrame, folder: str, dim: int) -> BucketedTables:
        """Initialize ``folder`` with a bucket count sized for ``points_df``, unless it has one."""
        spark = points_df.sparkSession
        if not (root := Folder(spark, folder)).exists(_N_BUCKETS_FILE):
            buckets_by_size = math.ceil(
                points_df.count() * (dim + 1) / VALUES_PER_BUCKET
            )
            max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
            n_buckets = min(
                max(buckets_by_size, spark.sparkContext.defaultParallelism), max_buckets
            )
            root.write_text(_N_BUCKETS_FILE, str(n_buckets))
        return cls(spark, folder)

    @cached_property
    def n_buckets(self) -> int:
        """The number of buckets in each table."""
        return int(self._folder.read_text(_N_BUCKETS_FILE))

    def has(self, name: str) -> bool:
        """Return whether a bucketed table with this name has been written."""
        return self._folder.exists(_N_BUCKETS_FILE) and bool(
            self._versions(name).current()
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        self._save(name, self._dealt(df))
        return self.read(name)

    def write_parts(
        self, df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
    ) -> None:
        """Write one table per entry in ``columns_by_table``, using a single shuffle."""
        with persisted(self._dealt(df)) as partitioned_df:
            for name, columns in columns_by_table.items():
                self._save(name, partitioned_df.select(*columns))

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``. Joins and aggregations on ``point_id`` run per bucket."""
        version = Folder(self._spark, self._versions(name).latest())
        location = version.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {_get_catalog_table_name(version.path)} ({version.read_text(_SCHEMA_FILE)})
            USING parquet CLUSTERED BY (point_id) SORTED BY (point_id) INTO {self.n_buckets} BUCKETS
            LOCATION '{location}'""")
        return self._spark.table(_get_catalog_table_name(version.path))

    def _dealt(self, df: DataFrame) -> DataFrame:
        # Cast to bigint, since the same id in another type would hash to a different bucket.
        typed_df = df.withColumn("point_id", F.col("point_id").cast("bigint"))
        return typed_df.repartition(self.n_buckets, "point_id")

    def _save(self, name: str, partitioned_df: DataFrame) -> None:
        with self._versions(name).publish() as version_dir:
            writer = partitioned_df.write.bucketBy(self.n_buckets, "point_id").sortBy(
                "point_id"
            )
            writer.saveAsTable(
                _get_catalog_table_name(version_dir), format="parquet", path=version_dir
            )
            Folder(self._spark, version_dir).write_text(
                _SCHEMA_FILE, partitioned_df.schema.toNullable().toDDL()
            )

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._folder.path}/{name}")


def _get_catalog_table_name(folder: str) -> str:
    return f"clustermill_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
