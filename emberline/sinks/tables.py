"""Parquet table sinks for appending or upserting micro-batches.

Each batch is written to a hidden staging folder and then renamed to ``batch_id=<n>``, so it appears atomically to any
Parquet reader. Batches that are already committed are skipped; data is never overwritten.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from emberline.operators.joins import semi_join_null_safe
from emberline.storage import Location, ManagedFolder

BATCH_ID = "batch_id"


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. Batch IDs arrive in ascending order, and the latest batch may be retried."""


class AppendTable:
    """An append-only table, optionally partitioned by the ``label`` column.

    The first streaming query to write to the table owns it, unless the table is ``shared`` by writers that use a
    common batch ID sequence.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        label: str | None = None,
        *,
        shared: bool = False,
    ):
        self.folder = Location(spark, path)
        self.label = label
        self.shared = shared

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.add(df, batch_id)

    def add(self, df: DataFrame, batch_id: int) -> ManagedFolder | None:
        """Write a batch and return its folder, or ``None`` if it already exists or is partitioned by ``label``."""
        if not self.shared:
            self._claim(df.sparkSession)
        batch_partition = f"{BATCH_ID}={batch_id}"
        if (self.folder / batch_partition).exists():
            # Force evaluation: Spark's stateful operators only commit a batch's state when its rows are computed.
            df.write.format("noop").mode("append").save()
            return None
        if not self.exists():
            self._schema_file.write_text(df.schema.json())
        staging_folder = ManagedFolder(self.folder, "_staged")
        try:
            df.write.parquet(staging_folder.path, partitionBy=self.label)
        except Exception:
            staging_folder.discard()
            raise
        if self.label is None:
            staging_folder.move_to(self.folder / batch_partition)
            return staging_folder
        for name in staging_folder.names():
            target = self.folder / name / batch_partition
            if name.startswith(f"{self.label}=") and not target.exists():
                (staging_folder / name).move_to(target)
        staging_folder.discard()
        return None

    def exists(self) -> bool:
        return self._schema_file.exists()

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Only applies to tables without a ``label``."""
        return (self.folder / f"{BATCH_ID}={batch_id}").exists()

    def read_batches(self, batch_ids: Sequence[int] = ()) -> DataFrame:
        """Read rows with their ``batch_id`` from all batches, or from ``batch_ids`` without listing other folders."""
        schema = StructType.fromJson(json.loads(self._schema_file.read_text())).add(
            BATCH_ID, "long"
        )
        paths = [
            f"{self.folder.path}/{BATCH_ID}={batch_id}" for batch_id in batch_ids
        ] or [self.folder.path]
        return self.folder.spark.read.load(
            paths, "parquet", schema, basePath=self.folder.path
        ).select(*schema.names)

    def read(self) -> DataFrame:
        return self.read_batches().drop(BATCH_ID)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order. Only applies to tables without a ``label``."""
        prefix = f"{BATCH_ID}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        )

    def _claim(self, spark: SparkSession) -> None:
        """Record the owning streaming query and reject others, whose batch IDs would be mistaken for retries."""
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner_file = self.folder / "_query_id"
        if query_id and not owner_file.exists():
            owner_file.write_text(query_id)
        elif query_id and owner_file.read_text() != query_id:
            raise FileExistsError(
                f"{self.folder.path} was written by a job with another checkpoint"
            )

    @property
    def _schema_file(self) -> Location:
        return self.folder / "_schema.json"


class SnapshotTable(AppendTable):
    """A table in which each batch is a small, complete snapshot. Reads return the latest snapshot."""

    def read(self) -> DataFrame:
        return (
            self.read_batches()
            .where(col(BATCH_ID) == max(self.batch_ids()))
            .drop(BATCH_ID)
        )


class UpsertTable:
    """A merge-on-read upsert table that returns the latest row for each key.

    Each batch stores only its changed rows, at most one per key. Compaction is tiered: every ``merge_every`` batches
    are merged into one, every ``merge_every`` of those are merged again, and so on. Write amplification and the number
    of folders per read therefore grow logarithmically with the batch count. Unless ``keep_history`` is set, folders
    that a writer has created and compacted are deleted at its next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        merge_every: int = 16,
        keep_history: bool = False,
        shared: bool = False,
    ):
        if merge_every < 2:
            raise ValueError("a merge takes at least two batches")
        self.keys = list(keys)
        self.merge_every = merge_every
        self.keep_history = keep_history
        self._changes = AppendTable(spark, f"{path}/changes", shared=shared)
        self._merges = AppendTable(
            spark, f"{path}/merges-of-{merge_every}", shared=True
        )
        self._made: list[tuple[int, ManagedFolder]] = []
        self._superseded: list[ManagedFolder] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        if folder := self._changes.add(df, batch_id):
            self._made.append((batch_id, folder))
        if self._span(batch_id) > 1 and not self._merges.holds(batch_id):
            self._merge(batch_id - self._span(batch_id) + 1, batch_id)

    def holds(self, batch_id: int) -> bool:
        return self._changes.holds(batch_id)

    def next_batch_id(self) -> int:
        return max(self._changes.batch_ids(), default=-1) + 1

    def read(
        self, as_of: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one at batch ``as_of``. ``keys_of`` filters by key before deduplication."""
        if as_of is not None and not self.holds(as_of):
            raise FileNotFoundError(f"{self._changes.folder.path} has no batch {as_of}")
        return self._newest(
            -1, self.next_batch_id() - 1 if as_of is None else as_of, keys_of
        )

    def versions(self) -> DataFrame:
        """Return the latest rows without deduplicating, which avoids a shuffle but may include superseded versions."""
        return self._versions(-1, self.next_batch_id() - 1)[0]

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the compaction that ends at ``batch_id``."""
        span = 1
        while batch_id > 0 and (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _merge(self, start_id: int, end_id: int) -> None:
        compacted_folder = self._merges.add(self._newest(start_id, end_id), end_id)
        for folder in () if self.keep_history else self._superseded:
            folder.discard()
        self._superseded = [
            folder for batch_id, folder in self._made if batch_id >= start_id
        ]
        self._made = [
            *(entry for entry in self._made if entry[0] < start_id),
            (end_id, compacted_folder),
        ]

    def _versions(self, start_id: int, end_id: int) -> tuple[DataFrame, int]:
        """Read the fewest folders that cover the inclusive batch range. Return their rows and the folder count."""
        ids_by_table: dict[AppendTable, list[int]] = defaultdict(list)
        while end_id >= start_id:
            is_compacted = self._span(end_id) > 1 and self._merges.holds(end_id)
            if is_compacted or self.holds(end_id):
                ids_by_table[self._merges if is_compacted else self._changes].append(
                    end_id
                )
            end_id -= self._span(end_id) if is_compacted else 1
        dfs = [
            table.read_batches(batch_ids) for table, batch_ids in ids_by_table.items()
        ]
        return reduce(
            DataFrame.unionByName, dfs or [self._changes.read_batches()]
        ), sum(map(len, ids_by_table.values()))

    def _newest(
        self, start_id: int, end_id: int, keys_of: DataFrame | None = None
    ) -> DataFrame:
        df, n_folders = self._versions(start_id, end_id)
        if keys_of is not None:
            df = semi_join_null_safe(df, keys_of, self.keys)
        if n_folders > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc(BATCH_ID))
            )
            df = df.withColumn("_age", version_rank).where(col("_age") == 1)
        return df.drop("_age", BATCH_ID)
