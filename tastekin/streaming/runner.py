"""Streaming input readers and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.operators.joins import explode_range
from tastekin.operators.ranking import first_per_group
from tastekin.session import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_SETTINGS,
    default_parallelism,
    defaults,
)
from tastekin.sources.files import Location
from tastekin.sources.published import PublishedTable
from tastekin.sources.readers import CATALOG_PREFIX, READ_OPTIONS, detect_format
from tastekin.sources.schemas import SCHEMAS
from tastekin.sources.scratch import passing_scratch, scratch_path, stage_measured
from tastekin.sources.store import StoredTable, is_stored_table
from tastekin.sources.workspace import Workspace

# Target number of micro-batches for a backlog. More are used if they would exceed the size limit.
DEFAULT_NUM_BATCHES = 3
_MAX_BATCH_BYTES_PER_CORE = 1 << 30

# Limits on batch rows and distinct keys for pushing a key filter down to stored table scans.
_SMALL_BATCH = 200
_MAX_PUSHDOWN_KEYS = 5000


def read_input_stream(
    workspace: Workspace, name: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Read the input ``name`` as a stream with its declared schema.

    A directory is monitored for new files. For a single file or a table, rows not seen by earlier
    runs are first copied to a landing directory. That requires a full scan of the input, which
    must be append-only.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    spark = workspace.spark
    location = workspace.location(name)
    if _is_landing_folder(workspace, location):
        source_path = location
        file_format = detect_format(spark, location)
    else:
        location = _copy_new_rows(workspace, name, batches)
        source_path = f"{location}/delivery-*"
        file_format = "parquet"
    bytes_per_batch = 1 + Location(spark, location).size() // batches
    return spark.readStream.load(
        source_path,
        file_format,
        SCHEMAS[name],
        maxBytesPerTrigger=min(
            bytes_per_batch, default_parallelism(spark) * _MAX_BATCH_BYTES_PER_CORE
        ),
        **READ_OPTIONS[file_format],
    )


def _is_landing_folder(workspace: Workspace, location: str) -> bool:
    return (
        not location.startswith(CATALOG_PREFIX)
        and Location(workspace.spark, location).is_folder()
        and not is_stored_table(workspace.spark, location)
    )


def _copy_new_rows(workspace: Workspace, name: str, batches: int) -> str:
    """Copy the input's new rows to its landing directory and return that directory."""
    spark = workspace.spark
    landing_dir = f"{workspace.out}/arrived_{name}"
    df = workspace.read(name)
    num_files = max(batches, df.rdd.getNumPartitions())
    if num_deliveries := sum(1 for _ in Location(spark, landing_dir).names()):
        ingested = spark.read.schema(df.schema).parquet(f"{landing_dir}/delivery-*")
        signed_rows = df.selectExpr("*", "1 AS gained").union(
            ingested.selectExpr("*", "-1")
        )
        deltas = signed_rows.groupBy(df.columns).agg(F.sum("gained").alias("gained"))
        deltas, metrics = stage_measured(
            deltas.filter("gained != 0"), least="min(gained)"
        )
        if metrics["least"] is None:
            return landing_dir
        if metrics["least"] < 0:
            raise ValueError(
                f"streamed rows of {name} have changed; use a new output folder"
            )
        df = explode_range(deltas, "gained", "copy").select(df.columns)
    PublishedTable(spark, landing_dir, f"delivery-{num_deliveries:06d}").replace(
        df.repartition(num_files)
    )
    return landing_dir


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch that reads the previous table version and versions its writes by batch id.

    Retries are therefore idempotent: a replayed batch sees the same state and skips the writes it
    has already committed.
    """

    rows: DataFrame
    number: int
    is_small: bool

    def touched(
        self, df: DataFrame, changes: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the rows of ``df`` whose key appears in ``changes``.

        Stored files are sorted by key. Small batches push a key filter down to the scan, which
        uses file statistics to skip non-matching data.
        """
        if self.is_small:
            pushdown_keys = (
                changes.select(key[0]).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
            )
            if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS:
                df = df.filter(F.col(key[0]).isin([row[0] for row in pushdown_keys]))
        return df.join(changes.select(*key).distinct(), list(key), "left_semi")

    def before(self, table: StoredTable) -> DataFrame:
        return table.read(as_of=self.number - 1)

    def append(self, table: StoredTable, df: DataFrame) -> DataFrame:
        return table.append(df, self.number)

    def upsert(
        self,
        table: StoredTable,
        df: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
    ) -> DataFrame:
        return table.upsert(df, key, self.number, clear)

    def add_counts(
        self, table: StoredTable, deltas: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the stored counts plus ``deltas`` for each key in ``deltas``, ready to upsert."""
        sums = [F.sum(name).alias(name) for name in deltas.columns if name not in key]
        return self._with_stored(table, deltas, key).groupBy(*key).agg(*sums)

    def keep_first(
        self,
        table: StoredTable,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[Column],
    ) -> DataFrame:
        """For each key in ``df``, upsert the new or stored row that sorts first by ``order_by``."""
        return self.upsert(
            table,
            first_per_group(self._with_stored(table, df, key), key, order_by),
            key,
        )

    def _with_stored(
        self, table: StoredTable, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        if table.version(as_of=self.number - 1) is None:
            return df
        return df.union(self.touched(self.before(table), df, key).select(df.columns))


def process_available_batches(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
) -> None:
    """Call ``process_batch`` on new and updated rows until all available input is processed.

    Offsets and operator state are stored under ``checkpoints/<name>`` in the output directory.
    Unless the session overrides it, state uses RocksDB with one partition per core: the count is
    fixed for the life of the stream, and Spark's default suits neither a laptop nor a cluster.
    """
    spark = workspace.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the batch once, which commits the operator state. Read it back through the caller's
        # session, because adaptive execution is disabled in a stateful stream's own session.
        with passing_scratch(spark):
            path = scratch_path(spark)
            batch_df.write.parquet(path)
            batch_df = spark.read.schema(batch_df.schema).parquet(path)
            process_batch(
                MicroBatch(
                    batch_df, batch_id, is_small=batch_df.count() <= _SMALL_BATCH
                )
            )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workspace.out}/checkpoints/{name}")
        .trigger(availableNow=True)
        .foreachBatch(on_batch)
    )
    with defaults(
        spark,
        {**ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS: str(default_parallelism(spark))},
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
