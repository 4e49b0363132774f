"""Key-value sinks for named hashes, with the columns ``hash_name``, ``field_name`` and ``stored_value``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from emberline.sinks.tables import UpsertTable, Sink

REDIS_SCHEMES = ("redis://", "rediss://")
ENTRIES_PER_COMMAND = 1_000


class RedisHashStore:
    """Writes hash fields with ``HSET``, using one connection per task. Writes are idempotent.

    ``connect`` runs on the executors and must return a client with ``hset(name, mapping=...)`` and ``close()``.
    """

    def __init__(self, connect: Callable[[], Any]):
        self.connect = connect

    @classmethod
    def from_url(cls, url: str) -> RedisHashStore:
        """Create a store from a Redis URL. Requires the ``redis`` package on the executors."""

        def connect() -> Any:
            try:
                import redis
            except ImportError as error:
                raise RuntimeError(
                    "writing to Redis needs the redis package on every executor"
                ) from error
            return redis.Redis.from_url(url)

        return cls(connect)

    def write(self, df: DataFrame, batch_id: int) -> None:
        connect = self.connect

        def write_partition(rows: Iterator[Row]) -> None:
            with closing(connect()) as client:
                while chunk := list(islice(rows, ENTRIES_PER_COMMAND)):
                    fields_by_hash = defaultdict(dict)
                    for row in chunk:
                        fields_by_hash[row.hash_name][row.field_name] = row.stored_value
                    for hash_name, fields in fields_by_hash.items():
                        client.hset(hash_name, mapping=fields)

        df.foreachPartition(write_partition)


class TableHashStore(UpsertTable):
    """A Parquet-backed hash store with last-write-wins semantics across jobs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["hash_name", "field_name"], shared=True)

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, self.next_batch_id())


def open_hash_store(spark: SparkSession, location: str) -> Sink:
    """Return a Redis store if ``location`` is a Redis URL, otherwise a Parquet-backed store at that path."""
    return (
        RedisHashStore.from_url(location)
        if location.startswith(REDIS_SCHEMES)
        else TableHashStore(spark, location)
    )
