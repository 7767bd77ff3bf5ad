"""Session helpers: time zone, shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Model tables (lexicon, modifiers, language profiles) are broadcast only when
# their row count is at or below this bound; above it the planner's shuffle join runs.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(app_name: str = "moodtide", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Calendar days and hours are UTC; pin the session zone so dates do not drift."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written layers.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and Spark runs in local mode, a private folder is created and
    registered; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    d = tempfile.mkdtemp(prefix="moodtide-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint this survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/moodtide/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side's row count against a bound."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, col: str, max_values: int = 1000) -> list:
    """Sorted distinct values of a low-cardinality column, refusing unbounded sets."""
    vals = [r[0] for r in df.select(col).distinct().limit(max_values + 1).collect()]
    if len(vals) > max_values:
        raise ValueError(f"{col} has more than {max_values} distinct values")
    return sorted(v for v in vals if v is not None)
