"""Session settings and the shared work folder for table outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chanlake.sources import fs

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Work folders made since the innermost `settle_result` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Event times are instants and day keys are UTC days, so the session zone is
    pinned to UTC.  Adaptive execution re-plans joins and coalesces shuffle
    partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Of a repeated key in a payload the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python 4 MB at a time, unless the session has a limit of its own.

    A batch of long texts is held several times over, by Spark and by each Python worker.
    """
    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, "4m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  When neither is set, a local session gets a fresh local
    folder; a cluster session fails, since its machines would not share one.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="chanlake-")
        spark.conf.set(_CHECKPOINT_KEY, base)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    except Exception:
        pass
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as it ends, not when the driver happens to collect garbage."""
    before = spark.conf.get(_CLEANUP_KEY, None)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_KEY)
        else:
            spark.conf.set(_CLEANUP_KEY, before)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps reuse its rows."""
    return write_table(df, new_work_dir(df.sparkSession, name))


def settle_result(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the table that ``build`` returns, then remove the work folders made on the way to it."""
    outer = _made.set(made := [])
    try:
        result = build()
    finally:
        _made.reset(outer)
    settled = settle(result, name)
    for path in made:
        fs.delete(spark, path)
    return settled
