"""Test harness for running streaming jobs one small input batch at a time."""

from __future__ import annotations

import time
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.session import default_settings
from emberline.streaming.job import STREAM_SETTINGS
from tests.comparison import collect_rows

MICROS_PER_SECOND = 1_000_000


@dataclass
class JobHarness:
    """Manage a job's source, output and state directories. Each run recreates the job to simulate a restart."""

    spark: SparkSession
    folder: Path

    def source(self, table):
        (self.folder / table.name).mkdir(exist_ok=True)
        return str(self.folder / table.name)

    def land(self, table, *rows):
        """Write rows to a new Parquet file in the table's source directory. Missing trailing values are null."""
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            f"{self.source(table)}/{time.time_ns()}.parquet",
        )
        # File streams order files by modification time, which has limited resolution.
        time.sleep(0.01)

    def define(self, job, *inputs, **options):
        return job(
            self.spark,
            *map(self.source, inputs),
            f"{self.folder}/out",
            f"{self.folder}/state",
            **options,
        )

    def run(self, job, *inputs, end=False, **options):
        job_instance = self.define(job, *inputs, **options)
        job_instance.run(end)
        return job_instance

    def carried(self, name):
        latest_dir = max(
            (self.folder / "state" / "carried").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        return self.spark.read.parquet(str(latest_dir / name))

    def state_keys(self, checkpoint="state", **options):
        """Return the job's keys from Spark's state store, in sorted order."""
        with default_settings(self.spark, STREAM_SETTINGS):
            return collect_sorted_rows(
                self.spark.read.format("statestore").load(
                    f"{self.folder}/{checkpoint}", **options
                ),
                "key.*",
            )


def collect_sorted_rows(df, *columns):
    return sorted(collect_rows(df.select(*columns)))


def make_message(partition, offset, payload=b"a,1,1", appended_at=0):
    return offset, "sensor", partition, None, payload, appended_at
