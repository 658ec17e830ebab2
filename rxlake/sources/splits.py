"""Scans with small input splits, to bound task memory regardless of table size.

A claim takes about 20 bytes in Parquet and over ten times that in a hash map or sort buffer, so
Spark's default 128 MB split would expand to gigabytes. Spark never splits a row group, so a task
still reads at least one.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxlake.session import create_isolated_session

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_BYTES_PER_TASK = 16 * 1024**2


class SmallSplitReader:
    """A reader that caps the input split size without changing the config of ``spark``.

    A smaller configured split size is preserved. A scan takes its split size from the session that
    opened the files, regardless of which session executes it. If ``num_tasks`` is set, splits are
    packed by size into approximately that many tasks.
    """

    def __init__(self, spark: SparkSession, num_tasks: int | None = None):
        size, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_SETTING).lower()
        ).groups()
        configured_bytes = int(size) * 1024 ** ["", *"kmgtp"].index(unit)
        conf = {
            _MAX_PARTITION_BYTES_SETTING: str(min(configured_bytes, _BYTES_PER_TASK))
        }
        if num_tasks:
            conf["spark.sql.files.maxPartitionNum"] = str(num_tasks)
            conf["spark.sql.files.openCostInBytes"] = "1"
        self._spark = spark
        self._opener = create_isolated_session(spark, conf)

    def parquet(self, path: str, schema: StructType) -> DataFrame:
        return bind_to_session(
            self._opener.read.schema(schema).parquet(path), self._spark
        )

    def table(self, name: str) -> DataFrame:
        self._opener.catalog.refreshTable(name)
        return bind_to_session(self._opener.table(name), self._spark)


def bind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Bind ``df`` to another session in the same application via a global temp view."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
