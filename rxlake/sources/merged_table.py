"""A merge-on-read table, partitioned by year, whose upserts and deletes write only the changes.

Changes are appended to a change log and merged at read time. Compaction, intended for off-peak
hours, merges them into the base table and retains only the latest version number for each key, so
that stale, late-arriving changes are still ignored.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxlake import schemas
from rxlake.operators.joins import SizedDataFrame, materialize_and_measure, sparse_join
from rxlake.sources import folders
from rxlake.sources.tables import PartitionedTable


class MergedTable:
    """A merge-on-read table whose change records carry ``version`` columns and a delete flag.

    For each ``key``, the change with the highest version replaces all matching base rows, or
    deletes them if ``withdrawn`` is set. Applying changes is idempotent and order-independent.
    The table name is registered in the catalog as a view that returns the same rows as ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        key: Sequence[str],
        version: StructType,
        shards: int = 1,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.columns = schema.names
        self._key = list(key)
        self._version = version.names
        self._change_schema = schemas.build_schema(
            schema, version, withdrawn=schemas.BOOLEAN
        )
        self.base = PartitionedTable(
            spark, f"{name}_base", location, schema, "year", "npi", shards
        )
        self.shards = self.base.shards
        self._publish_view()

    @cached_property
    def pending(self) -> PartitionedTable:
        """The log of changes since the last compaction."""
        return self._companion("pending", self._change_schema)

    @cached_property
    def folded(self) -> PartitionedTable:
        """The latest version compacted into the base table for each key."""
        fields = [self._change_schema[name] for name in (*self._key, *self._version)]
        return self._companion("folded", StructType(fields))

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by year."""
        return self._current(lambda table: table.read(periods))

    def read_keys(self, keys: SizedDataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which must include year and npi."""
        return self._current(lambda table: table.read_keys(keys))

    def files(self) -> list[str]:
        """List the data files of the base table and the change logs."""
        return [file for table in (self.base, *self._logs()) for file in table.files()]

    def changed_years(self) -> set[int]:
        return {year for table in self._logs() for year in table.periods()}

    def highest_version(self) -> tuple | None:
        max_version = F.max(F.struct(*self._version))
        versions = [
            log.read().agg(max_version).first()[0]
            for log in self._logs()
            if log.files()
        ]
        return max(filter(None, versions), default=None)

    def replace(self, periods: Sequence[int], df: DataFrame) -> None:
        """Overwrite the given years with ``df`` and clear their change logs."""
        self.base.replace(periods, df)
        for table in self._logs():
            table.clear(periods)

    def apply(self, changes: DataFrame) -> None:
        """Append changes to the pending log without reading or rewriting existing files."""
        self.pending.append(changes)
        self._publish_view()

    def compact(self, years: Sequence[int] | None = None) -> None:
        """Merge pending changes into the base table and compact small files.

        Reads return the same rows after every step, so an interrupted compaction is safe to rerun.
        """
        years = (
            sorted({*self.base.periods(), *self.changed_years()})
            if years is None
            else years
        )
        self._publish_view(compacting=True)
        self.base.rewrite(years, lambda _: self.read(years))
        pending_years = sorted(set(years).intersection(self.pending.periods()))

        def get_latest_versions(compacted: DataFrame) -> DataFrame:
            versions = compacted.union(
                self.pending.read(pending_years).select(compacted.columns)
            )
            latest = versions.groupBy(self._key).agg(
                F.max(F.struct(*self._version)).alias("last")
            )
            return latest.select(*self._key, "last.*")

        self.folded.rewrite(pending_years, get_latest_versions)
        self.pending.clear(pending_years)

    def _current(self, read_fn: Callable[[PartitionedTable], DataFrame]) -> DataFrame:
        base_df = read_fn(self.base)
        if not self._logs() or not self.pending.files():
            return base_df
        # Compacted changes have no payload and are identified by a null ``withdrawn``.
        changes = read_fn(self.pending)
        if self.folded.files():
            changes = changes.unionByName(
                read_fn(self.folded), allowMissingColumns=True
            )
        payload = F.struct(*[name for name in changes.columns if name not in self._key])
        latest_changes = materialize_and_measure(
            changes.groupBy(self._key)
            .agg(F.max_by(payload, F.struct(*self._version)).alias("latest"))
            .select(*self._key, "latest.*")
            .filter(F.col("withdrawn").isNotNull())
        )
        unchanged_df = sparse_join(
            base_df, latest_changes.select(*self._key), self._key, "left_anti"
        )
        return unchanged_df.select(self.columns).union(
            latest_changes.rows.filter(~F.col("withdrawn")).select(self.columns)
        )

    def _logs(self) -> list[PartitionedTable]:
        """Return the change log tables, or an empty list if they have not been created yet."""
        has_logs = folders.exists(self.spark, f"{self.location}_pending")
        return [self.pending, self.folded] if has_logs else []

    def _companion(self, suffix: str, schema: StructType) -> PartitionedTable:
        table_args = f"{self.name}_{suffix}", f"{self.location}_{suffix}"
        return PartitionedTable(
            self.spark, *table_args, schema, "year", "npi", self.shards
        )

    def _publish_view(self, compacting: bool = False) -> None:
        columns, key, version = map(", ".join, (self.columns, self._key, self._version))
        query = f"SELECT {columns} FROM {self.base.relation(compacting)}"
        if self._logs():
            query += f"""
                ANTI JOIN winners USING ({key})
                UNION ALL SELECT {columns} FROM winners WHERE NOT withdrawn"""
            query = f"""
                WITH versions AS (
                    SELECT {key}, {version} FROM {self.pending.name}
                    UNION ALL SELECT {key}, {version} FROM {self.folded.relation(compacting)}),
                latest AS (SELECT {key}, max(struct({version})) AS v FROM versions GROUP BY {key}),
                winners AS (
                    SELECT DISTINCT * FROM {self.pending.name}
                    SEMI JOIN (SELECT {key}, v.* FROM latest) USING ({key}, {version}))
                {query}"""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")
