"""Spark session setup and utilities shared by all jobs."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Runtime configs, which can change on an active session. Each is applied only if the user has not set it.
SQL_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, and a projection over all features exceeds that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds one entry per key, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Configs that take effect only at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Iterative fits run hundreds of short Python tasks, which start faster without TCP. On a cluster, working
# directory paths may be too long for a Unix domain socket, so this is enabled by default only in local mode.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}

_ship_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("oddsmith").config(map=STARTUP_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if _is_local(master) else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default SQL configs that are not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster it is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="oddsmith-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors by distributing a zip file through the checkpoint directory.

    This is a no-op if the package was itself loaded from a zip file, as with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = (
            f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        file_system, jvm_path = hadoop_path(spark, zip_path)
        with closing(file_system.create(jvm_path)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_to.add(spark.sparkContext)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
