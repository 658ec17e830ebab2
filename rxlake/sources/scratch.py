"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Reused results are written there as Parquet rather than cached. This lets them survive executor
loss, avoids holding memory after the job, and allows column pruning on each read.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rxlake.session import create_isolated_session
from rxlake.sources import folders
from rxlake.sources.splits import SmallSplitReader, bind_to_session

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    local_dir = folders.TemporaryFolder(
        spark, f"file:{tempfile.gettempdir()}", "rxlake"
    )
    sc.setCheckpointDir(local_dir.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the scratch scope or application exits."""
    folder = folders.TemporaryFolder(spark, _checkpoint_root(spark), label)
    register_cleanup(folder.remove)
    return folder.path


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the current scratch scope exits. No-op outside a scope."""
    if scope := _scope.get():
        scope.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and temporary warehouses created in this context.

    Intended for repeated jobs in a long-running application. Write results before the scope exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, folder: str | None = None, tidy: bool = False
) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder`` or a new scratch directory, and read them back.

    If ``tidy`` is set, shuffle files are deleted as soon as the write completes.
    """
    path = f"{folder or create_scratch_folder(rows.sparkSession, 'rows')}/data"
    (with_shuffle_cleanup(rows) if tidy else rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and read them in small splits for downstream sorts or aggregations."""
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/data"
    rows.write.parquet(path)
    return SmallSplitReader(rows.sparkSession).parquet(path, rows.schema)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a session that deletes shuffle files as soon as an action completes.

    Spark otherwise retains them for up to 30 minutes, so disk usage accumulates across large jobs.
    """
    return bind_to_session(
        rows,
        create_isolated_session(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}),
    )
