"""Parquet tables in the session catalog, with write semantics that make reruns safe.

All tables are external. If a table's files exist but its catalog entry does not, as happens with
the in-memory catalog between applications, opening it registers it again. Concurrent writers are
not supported.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rxlake.operators.joins import (
    SizedDataFrame,
    lookup_join,
    materialize_and_measure,
    sparse_join,
)
from rxlake.sources import folders
from rxlake.sources.literals import create_local_dataframe
from rxlake.sources.scratch import materialize
from rxlake.sources.splits import SmallSplitReader

_SHARD_PREFIX = "shard_of_"
_BYTES_PER_FILE = 256 * 1024**2
_ROWS_PER_FILE = 1_000_000
_PENDING_PERIODS_SCHEMA = StructType([StructField("period", LongType())])

Partition = tuple[int, int]


def partition_of_file(path: str) -> Partition:
    period, shard = (int(segment.split("=")[1]) for segment in path.split("/")[-3:-1])
    return period, shard


class Table:
    """Base class for an external table with a catalog name and a storage location."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location

    def _declare(self, columns: str = "", partition_clause: str = "") -> None:
        folders.make_dirs(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {columns} USING parquet {partition_clause} "
            "LOCATION :location",
            args={"location": self.location},
        )

    def _current_rows(self) -> DataFrame:
        """Refresh and read the table.

        Another session, such as a streaming query's, may have made the cached file listing stale.
        """
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


class FullRefreshTable(Table):
    """A table whose data and schema are overwritten on every load."""

    def read(self) -> DataFrame:
        if not folders.exists(self.spark, self.location):
            raise FileNotFoundError(f"{self.name} has not been loaded")
        self._declare()
        return self._current_rows()

    def overwrite(self, rows: DataFrame) -> None:
        rows.write.saveAsTable(
            self.name, format="parquet", mode="overwrite", path=self.location
        )


class LogTable(Table):
    """A table that supports only appends and truncation."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, schema: StructType
    ):
        super().__init__(spark, name, location)
        self.schema = schema
        self._declare(f"({schema.toDDL()})")

    def read(self) -> DataFrame:
        return self._current_rows()

    def append(self, rows: DataFrame) -> None:
        rows.select(self.schema.names).write.insertInto(self.name)

    def append_records(self, records: Iterable[Sequence]) -> None:
        """Append a small batch of records, with values in schema order, as a single file."""
        self.append(
            create_local_dataframe(self.spark, records, self.schema).coalesce(1)
        )

    def clear(self) -> None:
        create_local_dataframe(self.spark, [], self.schema).write.insertInto(
            self.name, overwrite=True
        )


class PartitionedTable(Table):
    """A table partitioned by a period, such as year, and then by a hash of the shard key.

    New files are swapped in only after the whole job succeeds, so a job failure or executor loss
    leaves existing data unchanged. The shard count is encoded in the partition column name, so it
    is fixed at creation and ``shards`` is ignored when opening an existing table.

    ``on_swap`` is an optional callback invoked with each period that ``rewrite`` swaps in.
    """

    on_swap: Callable[[int], None] | None = None

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        period: str,
        shard_key: str,
        shards: int = 1,
    ):
        super().__init__(spark, name, location)
        self.columns = schema.names
        self._schema = schema
        self._period = period
        self._shard_key = shard_key
        if not spark.catalog.tableExists(name):
            self._register(schema, shards)
        self._stored_columns = spark.table(name).columns
        self._shard = self._stored_columns[-1]
        self.shards = int(self._shard.removeprefix(_SHARD_PREFIX))

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered by period."""
        df = self._whole_rows()
        if periods is not None:
            df = df.filter(F.col(self._period).isin(list(periods)))
        return df.select(self.columns)

    def read_keys(self, keys: SizedDataFrame) -> DataFrame:
        """Return the rows matching ``keys``, which must include the period and shard key."""
        candidates = self._whole_rows().filter(
            self._within(self._partitions_of(keys.rows))
        )
        return sparse_join(candidates, keys, keys.rows.columns, "left_semi").select(
            self.columns
        )

    def relation(self, will_rewrite: bool = False) -> str:
        """Return a SQL relation for views that matches ``read``, even during an incomplete swap."""
        if not (will_rewrite or self._has_been_rewritten()):
            return self.name
        join_clause = f"JOIN {self._unfinished.name} ON {self._period} = period"
        return f"""(
            SELECT * FROM {self.name} ANTI {join_clause}
            UNION ALL SELECT * FROM {self._staged.name} SEMI {join_clause})"""

    def files(self) -> list[str]:
        return self.read().inputFiles()

    def periods(self) -> list[int]:
        """Return the sorted periods that have at least one data file."""
        return sorted({partition_of_file(file)[0] for file in self.files()})

    def append(self, rows: DataFrame, file_prefix: str = "part") -> None:
        self.recover()
        rows.sparkSession.sql(
            f"INSERT INTO {self.name} WITH ('mapreduce.output.basename' = '{file_prefix}') "
            "SELECT * FROM {rows}",
            rows=self._clustered(self._with_shard(rows)),
        )

    def missing_from(self, files: Sequence[str], incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows, assumed distinct, that are not in the given table files.

        Existing rows are prefiltered by hash, so only candidate matches are compared in full.
        """
        if not files:
            return incoming_df
        incoming_df = materialize(incoming_df)
        file_names = [file.rpartition("/")[2] for file in files]
        existing_df = self._read_partitions(self._partitions_of(incoming_df))
        existing_df = existing_df.filter(F.col("_metadata.file_name").isin(file_names))
        digest = F.xxhash64(*self.columns).alias("digest")
        digests = materialize_and_measure(incoming_df.select(digest))
        if not digests.small:
            digests = materialize_and_measure(
                digests.rows.join(existing_df.select(digest), "digest", "left_semi")
            )
        # Wrapping the row in a struct gives a single null-safe join key.
        row = F.struct(*self.columns).alias("row")
        candidates = lookup_join(
            existing_df.select(digest, row), digests, ["digest"], "left_semi"
        )
        missing_df = lookup_join(
            incoming_df.select(digest, row), candidates, ["digest", "row"], "left_anti"
        )
        return missing_df.select("row.*")

    def replace(self, periods: Iterable[int], rows: DataFrame) -> None:
        """Overwrite the given periods with ``rows``, failing if a row belongs to another period.

        The swap is not atomic, so ``rows`` must come from another source to allow a retry after a
        crash. Use ``rewrite`` for rows derived from this table.
        """
        self.recover()
        self._overwrite(periods, rows)

    def rewrite(
        self, periods: Sequence[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given periods by applying ``transform``, without data loss on a crash.

        The new rows are written to a staging table before the periods are marked as unfinished.
        Until the swap completes, reads of those periods are served from the staging table.
        """
        self.recover()
        if periods:
            self._staged.replace(periods, transform(self.read(periods)))
            self._unfinished.append_records([period] for period in periods)
            self.recover()

    def recover(self) -> None:
        """Complete any unfinished swap, compacting the output files. Runs before every write."""
        if periods := self._unfinished_periods():
            for period in periods:
                existing_df = self._read_partitions(
                    {(period, shard) for shard in range(self.shards)}
                )
                staged_df = self._staged._in_large_files(
                    period, len(existing_df.inputFiles())
                )
                self._overwrite([period], staged_df)
                if self.on_swap:
                    self.on_swap(period)
            self._unfinished.clear()
            self._staged.clear(periods)

    def clear(self, periods: Iterable[int]) -> None:
        self.recover()
        for partition in set(map(partition_of_file, self.read(periods).inputFiles())):
            self._clear(partition)

    @cached_property
    def _staged(self) -> PartitionedTable:
        table_args = self.spark, f"{self.name}_staged", f"{self.location}_staged"
        return PartitionedTable(
            *table_args, self._schema, self._period, self._shard_key, self.shards
        )

    @cached_property
    def _unfinished(self) -> LogTable:
        table_args = (
            self.spark,
            f"{self.name}_unfinished",
            f"{self.location}_unfinished",
        )
        return LogTable(*table_args, _PENDING_PERIODS_SCHEMA)

    def _has_been_rewritten(self) -> bool:
        return folders.exists(self.spark, f"{self.location}_unfinished")

    def _unfinished_periods(self) -> list[int]:
        if not self._has_been_rewritten():
            return []
        return sorted(row.period for row in self._unfinished.read().collect())

    def _in_large_files(self, period: int, num_old_files: int) -> DataFrame:
        """Read a period with one DataFrame partition per output file.

        Each write task sorts all its rows, so sizing uses row count rather than compressed size.
        The file count exceeds ``num_old_files`` only if the files would otherwise be too large.
        """
        path = f"{self.location}/{self._period}={period}"
        size_bytes = folders.exists(self.spark, path) and folders.size_in_bytes(
            self.spark, path
        )
        target_files = math.ceil(self.read([period]).count() / _ROWS_PER_FILE)
        num_files = max(
            min(target_files, num_old_files or target_files),
            size_bytes // _BYTES_PER_FILE,
            1,
        )
        df = (
            SmallSplitReader(self.spark, num_files)
            .table(self.name)
            .filter(F.col(self._period) == period)
        )
        return df.select(self.columns).coalesce(max(num_files, num_old_files))

    @cached_property
    def _splits(self) -> SmallSplitReader:
        return SmallSplitReader(self.spark)

    def _scan(self) -> DataFrame:
        """Read the table in small splits, refreshing it so that its views see the same files."""
        self.spark.catalog.refreshTable(self.name)
        return self._splits.table(self.name)

    def _whole_rows(self) -> DataFrame:
        df = self._scan()
        if periods := self._unfinished_periods():
            is_unfinished = F.col(self._period).isin(periods)
            return df.filter(~is_unfinished).union(
                self._staged._scan().filter(is_unfinished)
            )
        return df

    def _register(self, schema: StructType, shards: int) -> None:
        """Register the table in the catalog and recover any existing partitions."""
        existing_shard_cols = [
            shard_dir.split("=")[0]
            for period_dir in folders.list_directory(self.spark, self.location)
            for shard_dir in folders.list_directory(
                self.spark, f"{self.location}/{period_dir}"
            )
        ]
        shard_col = (
            existing_shard_cols[0]
            if existing_shard_cols
            else f"{_SHARD_PREFIX}{shards}"
        )
        columns = f"({schema.toDDL()}, {shard_col} INT)"
        partition_clause = f"PARTITIONED BY ({self._period}, {shard_col})"
        self._declare(columns, partition_clause)
        if existing_shard_cols:
            self.spark.catalog.recoverPartitions(self.name)

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64(self._shard_key), F.lit(self.shards)).cast("int")
        return rows.withColumn(self._shard, shard)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by period and shard, splitting skewed shards, for few, evenly sized files."""
        rows = rows.select(self._stored_columns)
        return (
            rows
            if self.shards == 1
            else rows.hint("rebalance", self._period, self._shard)
        )

    def _partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of ``rows``, at most periods * shards pairs."""
        partitions = self._with_shard(rows).select(self._period, self._shard).distinct()
        return {tuple(row) for row in partitions.collect()}

    def _within(self, partitions: set[Partition]) -> Column:
        if not partitions:
            return F.lit(False)
        partition_ids = ", ".join(
            str(period * self.shards + shard) for period, shard in partitions
        )
        return F.expr(
            f"bigint({self._period}) * {self.shards} + {self._shard} IN ({partition_ids})"
        )

    def _read_partitions(self, partitions: set[Partition]) -> DataFrame:
        df = self._current_rows()
        return df.filter(self._within(partitions)).select(self.columns)

    def _overwrite(self, periods: Iterable[int], rows: DataFrame) -> None:
        """Overwrite exactly these periods. A row outside them fails the write before commit."""
        partitions = set(product(periods, range(self.shards)))
        error_message = F.format_string(
            f"{self.name}: a row with {self._period} %s is outside what is being replaced",
            self._period,
        )
        validated_period = F.when(
            self._within(partitions), F.col(self._period)
        ).otherwise(F.raise_error(error_message))
        replacement = self._clustered(
            self._with_shard(rows).withColumn(self._period, validated_period)
        )
        old_files = set(self._read_partitions(partitions).inputFiles())
        replacement.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} WITH ('partitionOverwriteMode' = 'dynamic') "
            "SELECT * FROM {replacement}",
            replacement=replacement,
        )
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        if old_files:
            stale_files = old_files.intersection(
                self._read_partitions(partitions).inputFiles()
            )
            for partition in partitions.intersection(
                map(partition_of_file, stale_files)
            ):
                self._clear(partition)

    def _clear(self, partition: Partition) -> None:
        period, shard = partition
        nulls = ", ".join(["NULL"] * (len(self.columns) - 1))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} "
            f"PARTITION ({self._period} = {period}, {self._shard} = {shard}) "
            f"SELECT {nulls} WHERE false"
        )
