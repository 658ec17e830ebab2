"""SparkSession setup for the CLI and tests. The library accepts any classic Spark session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Most jobs share the same large generated cleaning code, which a small cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "rxlake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session, or create one with ``conf`` merged over the defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus session-local overrides from ``conf``."""
    session = spark.newSession()
    defaults = session.conf.getAll
    # The session builder may also have set core configs, such as the checkpoint directory.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    changed = {
        key: value
        for key, value in spark.conf.getAll.items()
        if defaults.get(key) != value
    }
    for key, value in {**changed, **conf}.items():
        session.conf.set(key, value)
    return session
