"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillsweep.errors import SettingError
from tillsweep.sources.files import FileSystem, unique_name

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsweep-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a job's store or documents when no folder was specified."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, but preserves column pruning and gives the planner
    accurate sizes for broadcast join decisions. The table is deleted when the enclosing
    `scratch_scope` exits, or on application exit if there is none.
    """
    return _write_temporary(df, _scope.get(None))


def materialize_with_metrics(
    df: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect metrics during the write, avoiding a second job."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return (
        _write_temporary(observed_df, _scope.get(None), partition_by),
        observation.get,
    )


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    outer_scope = _scope.get(None)
    with scratch_scope():
        return _write_temporary(build(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's materialized tables on exit, so streams do not exhaust scratch space."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def rolling_table() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` for loop state that deletes the previous table after each write."""
    with ExitStack() as scope:

        def materialize_next(df: DataFrame) -> DataFrame:
            with scope.pop_all():
                return _write_temporary(df, scope)

        yield materialize_next


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they remain until driver garbage collection and accumulate across loop iterations.
    Use this for steps that materialize their results and therefore never reuse a shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write_temporary(
    df: DataFrame, scope: ExitStack | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    temp_dir = FileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir, "intermediate", scope
    )
    df.write.mode("append").parquet(temp_dir, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(temp_dir)
