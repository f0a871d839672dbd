"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.barwright.shuffle.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000

# These settings only affect performance; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("barwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to all executors.

    In local mode, this defaults to a temporary folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="barwright-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(
        f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
    file_system = path.getFileSystem(sc._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to enable column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps concurrently so that one step's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to two per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or 2 * spark.sparkContext.defaultParallelism
    )


def estimate_shuffle_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions for ``n_rows`` to bound the rows per task, at least :func:`get_shuffle_partitions`."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / rows_per_task))


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
