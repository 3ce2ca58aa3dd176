"""A crash-safe Parquet table that holds one row per key and supports upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    max_by,
    md5,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rxtrends.operators.frames import columns_except, union_sources
from rxtrends.sources import folders

# Compact the table into a full snapshot after this many upserts to keep reads cheap.
COMPACT_AFTER = 16
_SNAPSHOT = "snapshot"
_PARTITION = "year"


def content_hash(*columns: str) -> Column:
    """Aggregate rows into a content hash, used as a batch label to detect replayed batches."""
    digest = F.sum(xxhash64(*columns).cast("decimal(38, 0)"))
    return md5(concat_ws(" ", count("*"), digest)).substr(1, 16).alias("label")


class KeyedTable:
    """A merge-on-read table of ``<number>-<label>`` batches, where the latest row per key wins.

    An upsert writes only the changed rows. A batch is committed once it is marked done, and each
    label is applied only once, so a restarted job neither duplicates nor loses data. Batches before
    the latest snapshot are skipped. Keys must be non-null, and concurrent writers are unsupported.

    If ``year`` is part of the key, batches are partitioned by year, so a correction reads only the
    affected partitions. A partitioned table requires ``schema``, unless it is set by a write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        names = folders.list_directory(spark, folder)
        self._batches = [
            name for name in names if folders.is_done(spark, f"{folder}/{name}")
        ]
        base_indices = [
            i
            for i, label in enumerate(self.labels)
            if label.startswith(f"{_SNAPSHOT}-")
        ]
        self._batches = self._batches[max(base_indices, default=0) :]

    @property
    def labels(self) -> list[str]:
        """The labels of the committed batches, oldest first."""
        return [batch.partition("-")[2] for batch in self._batches]

    def create(self, df: DataFrame, version: str) -> None:
        """Write the initial snapshot, unless it already exists for this input version.

        A different version resets the table, so every upsert is applied again.
        """
        label, self._schema = f"{_SNAPSHOT}-{version}", df.schema
        if self.labels[:1] != [label]:
            self._append(df, label)
            self._batches = self._batches[-1:]

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, one per key, unless a batch with this label is already committed."""
        if label not in self.labels:
            self._append(df, label or "upsert")
        if len(self._live_batches()) > COMPACT_AFTER:
            self._append(self.read(), _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the current state of the table. Later upserts do not affect the result."""
        if not self._batches:
            return self._spark.createDataFrame([], self._schema)
        base_batch, *delta_batches = self._live_batches()
        base_df = self._scan([base_batch])
        if not delta_batches:
            return base_df
        changes_df = self._scan(delta_batches)
        unchanged_df = base_df.join(changes_df, self._key, "left_anti")
        if len(delta_batches) > 1:
            changes_df = self._newest(self._versions(delta_batches))
        return unchanged_df.unionByName(changes_df).select(*base_df.columns)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, which may contain only key columns.

        Only the requested years are read, and only matching rows are deduplicated across batches.
        """
        versions_df = self._versions(self._live_batches())
        if _PARTITION in keys_df.columns:
            years = keys_df.agg(collect_set(_PARTITION)).first()[0]
            versions_df = versions_df.filter(col(_PARTITION).isin(years))
        if keys_df.columns == [_PARTITION]:
            return self._newest(versions_df)
        return self._newest(versions_df.join(keys_df, keys_df.columns, "left_semi"))

    def read_first(self) -> DataFrame:
        """Return the rows of the initial batch."""
        return self._scan(self._batches[:1])

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows of the batch with the given label."""
        return self._scan([self._batches[self.labels.index(label)]])

    def _versions(self, batches: list[str]) -> DataFrame:
        """Union the batches, adding a ``batch`` name column that sorts in commit order."""
        batch_dfs = (
            self._scan([batch]).withColumn("batch", lit(batch)) for batch in batches
        )
        return union_sources(*batch_dfs)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        values = struct(*columns_except(versions_df, *self._key, "batch"))
        latest_values = max_by(values, "batch").alias("newest")
        return (
            versions_df.groupBy(*self._key)
            .agg(latest_values)
            .select(*self._key, "newest.*")
        )

    def _live_batches(self) -> list[str]:
        snapshot_indices = [
            i for i, label in enumerate(self.labels) if label == _SNAPSHOT
        ]
        return self._batches[max(snapshot_indices, default=0) :]

    def _scan(self, batches: list[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = union_sources(
            *(reader.parquet(f"{self._folder}/{batch}") for batch in batches)
        )
        return df.select(*self._schema.names) if self._schema else df

    def _append(self, df: DataFrame, label: str) -> None:
        batch_number = (
            int(self._batches[-1].partition("-")[0]) + 1 if self._batches else 0
        )
        batch = f"{batch_number:08d}-{label}"
        writer = df.write
        if _PARTITION in self._key:
            # Rebalance to avoid small files while still splitting large year partitions.
            writer = df.hint("rebalance", _PARTITION).write.partitionBy(_PARTITION)
        writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self._folder}/{batch}")
        folders.mark_done(self._spark, f"{self._folder}/{batch}")
        self._batches.append(batch)
        self._schema = df.schema
