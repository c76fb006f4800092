"""Keep intermediate results in shared storage so they survive executor loss."""

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Target bytes per task when reading a checkpoint. Smaller tasks aren't worth the overhead.
TASK_BYTES = 8 * 1024 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/footfall-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory under the checkpoint directory and delete it if the block succeeds."""
    with Files(spark).work_folder(get_checkpoint_dir(spark)) as name:
        yield f"{get_checkpoint_dir(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that several steps read, computing it once and truncating lineage.

    Upstream shuffle files are released immediately rather than at the next garbage collection.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    df.rdd.cleanShuffleDependencies()
    return _coalesce_small_files(checkpointed)


def _coalesce_small_files(checkpointed: DataFrame) -> DataFrame:
    """Coalesce small checkpoint files into fewer tasks, as Spark does for table scans."""
    rdd = checkpointed._jdf.logicalPlan().rdd()
    spark = checkpointed.sparkSession
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    if rdd.getNumPartitions() <= min_partitions:
        return checkpointed
    size_bytes = Files(spark).size(rdd.getCheckpointFile().get())
    return checkpointed.coalesce(
        max(math.ceil(size_bytes / TASK_BYTES), min_partitions)
    )
