"""Source table definitions and schemas for the sensor fleet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTES_PER_BATCH_SETTING = "spark.emberline.bytesPerBatch"
BYTES_PER_CORE = 256 << 20
FILES_IN_ORDER_SETTING = "spark.emberline.filesInOrder"
TABLE_SCHEME = "table:"


def bytes_per_batch(spark: SparkSession) -> str:
    """Return the micro-batch size limit for jobs whose results do not depend on how files are batched."""
    return spark.conf.get(
        BYTES_PER_BATCH_SETTING,
        str(BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
    )


@dataclass(frozen=True)
class Table:
    """A Parquet dataset with a declared schema. A location is a single file or a folder that is read recursively."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, self.location(data_dir))

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(location)
        )

    def register(self, spark: SparkSession, name: str, location: str) -> None:
        """Register the data at ``location`` as an external table in the catalog."""
        schema = StructType.fromDDL(self.schema)
        spark.catalog.createTable(
            name, location, "parquet", schema, recursiveFileLookup="true"
        )

    def stream(
        self, spark: SparkSession, location: str, *, any_order: bool = False
    ) -> DataFrame:
        """Stream existing and new rows from ``location``. Use ``table:<name>`` to stream from a catalog table.

        A backlog is processed in size-limited batches if the job is order-independent (``any_order``) or the session
        config declares that files arrive in order. Otherwise each micro-batch reads all available files, so files
        delivered together are never split across batches and ordering is preserved.
        """
        if location.startswith(TABLE_SCHEME):
            return spark.readStream.table(location.removeprefix(TABLE_SCHEME)).to(
                StructType.fromDDL(self.schema)
            )
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if any_order or spark.conf.get(FILES_IN_ORDER_SETTING, "false") == "true":
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch(spark))
        return reader.parquet(location)


SENSOR_READINGS = Table(
    "sensor_readings",
    "seq bigint, sensor_id string, ts bigint, temperature double, received_at timestamp",
)
SENSOR_LINES = Table("sensor_lines", "seq bigint, line string, received_at timestamp")
TEXT_LINES = Table("text_lines", "line_no bigint, line string, received_at timestamp")
TOPIC_MESSAGES = Table(
    "topic_messages",
    "msg_offset bigint, topic string, partition_id bigint, msg_key binary, payload binary, appended_at timestamp",
)
DEVICE_EVENTS = Table(
    "device_events",
    "event_id bigint, sensor_id string, event_time timestamp, code int, event_name string, kind string, "
    "temperature double, detail string",
)
SETPOINT_CHANGES = Table(
    "setpoint_changes",
    "change_id bigint, sensor_id string, ts bigint, setpoint double, received_at timestamp",
)
STORE_ENTRIES = Table(
    "store_entries", "hash_name string, field_name string, stored_value string"
)
ALERT_RULES = Table(
    "alert_rules",
    "version_id bigint, rule_name string, effective_ts bigint, id_prefix string, low_limit double, "
    "high_limit double, enabled boolean",
)

ALL_TABLES = (
    SENSOR_READINGS,
    SENSOR_LINES,
    TEXT_LINES,
    TOPIC_MESSAGES,
    DEVICE_EVENTS,
    SETPOINT_CHANGES,
    STORE_ENTRIES,
    ALERT_RULES,
)
