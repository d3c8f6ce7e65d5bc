"""Spark session setup, configurable size thresholds, and checkpointing to truncate lineage."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class SizeThreshold(NamedTuple):
    """A size limit above which a step switches from its fast path to a partitioned strategy."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table.
BROADCAST_BYTES = SizeThreshold("spark.rooftree.broadcastBytes", 128 * 1024 * 1024)
# Maximum number of tree nodes to broadcast, at 20 bytes each: 200 full trees of depth 15.
BROADCAST_NODES = SizeThreshold("spark.rooftree.broadcastNodes", 200 * 2**16)
# Maximum number of rows to sort in one window partition.
WINDOW_ROWS = SizeThreshold("spark.rooftree.windowRows", 100_000)
# Maximum number of rows per key or tree node to send to a single task.
TASK_ROWS = SizeThreshold("spark.rooftree.taskRows", 1_000_000)
# Node count above which a tree is stored across multiple rows. Spark limits a row to 2 GB.
TREE_NODES = SizeThreshold("spark.rooftree.treeNodes", 2**21)

# Parquet's default row group size and Spark's default minimum file split size.
_ROW_GROUP_BYTES = 128 * 2**20
_LEAST_SPLIT_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of each column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # These settings allow generated code to be reused across job steps and micro-batches.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("rooftree").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines share, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all machines share."
            )
        shared_dir = tempfile.mkdtemp(prefix="rooftree-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/rooftree-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and get an accurate size estimate.

    Use this instead of ``checkpoint`` for iterative joins. A checkpoint inherits its plan's size
    estimate, which every join multiplies. After a dozen iterations the estimate has millions of
    digits, and query planning stalls.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, collecting the count ``n_rows`` and ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("n_rows"), *metric_columns)
    )
    return materialized_df, observation.get


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns`` so they are evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each string several times. Filters on a generator's output are not pushed below it.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *rows.columns
    )


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small, untransformed scan that would otherwise leave most cores idle.

    This applies to scans with few splits, or of a single file whose splits may all fall in one row
    group. The check uses file sizes, so it triggers no job. Hash partitioning on a unique key
    avoids the sort that Spark needs to make round-robin partitioning deterministic.
    """
    plan = df._jdf.queryExecution().analyzed()
    if not plan.children().isEmpty():
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files = len(df.inputFiles())
    n_bytes = int(plan.stats().sizeInBytes())
    if n_files == 1:
        should_repartition = n_bytes <= n_cores * _ROW_GROUP_BYTES
    else:
        should_repartition = n_files + n_bytes // _LEAST_SPLIT_BYTES <= n_cores // 2
    return df.repartition(n_cores, *unique_key) if should_repartition else df


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
