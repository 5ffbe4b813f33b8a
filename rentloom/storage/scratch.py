"""Materialize intermediate tables in the cluster's shared folder and estimate table sizes."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from rentloom.functions.sql import column
from rentloom.session import apply_codegen_limits
from rentloom.storage import files

# The broadcast threshold applies to the compressed file size. The in-memory size may be larger by up to this factor.
MAX_EXPANSION_FACTOR = 16

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, from ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="rentloom-"))
    return f"{(checkpoint_dir or sc.getCheckpointDir()).rstrip('/')}/rentloom"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_current_scope.reset, _current_scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession, until: ExitStack | None = None) -> str:
    """Create a temporary folder under the shared folder and return its path.

    It is deleted when ``until`` closes if given, otherwise when the active ``scratch_scope`` or the application ends.
    """
    path = f"{get_shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, path)
    if cleanup_stack := until or _current_scope.get():
        cleanup_stack.callback(cleanup)
    return path


def materialize(table: DataFrame, until: ExitStack | None = None) -> DataFrame:
    """Write a table to a scratch folder and read it back, so that it is computed only once.

    Unlike a cache, the copy survives executor loss, truncates the lineage, allows column pruning for each
    reader and gives the planner accurate size statistics. See ``create_scratch_folder`` for when it is deleted.
    """
    spark = table.sparkSession
    path = create_scratch_folder(spark, until)
    with apply_codegen_limits(spark):
        table.write.mode("append").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def planned_bytes(table: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a scan, a conservative estimate otherwise."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size as eight bytes per field plus the length of each non-numeric, non-boolean value."""
    variable_width_columns = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    variable_bytes = F.octet_length(
        F.concat_ws(
            "", *[column(name).cast("string") for name in variable_width_columns]
        )
    )
    return (
        table.agg(F.sum(8 * (len(table.columns) + 1) + variable_bytes)).first()[0] or 0
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    The planner's estimate must be within ``spark.sql.autoBroadcastJoinThreshold``. Unless it is far below that,
    the in-memory size is checked too, because repeated values compress to almost nothing on disk.
    """
    size = planned_bytes(table)
    threshold = _get_broadcast_threshold(table)
    return size <= threshold and (
        MAX_EXPANSION_FACTOR * size <= threshold
        or _estimate_size_bytes(table) <= MAX_EXPANSION_FACTOR * threshold
    )


def with_size_statistics(table: DataFrame) -> DataFrame:
    """Give an aggregate usable size statistics, so that ``is_broadcastable`` avoids false negatives.

    The planner assumes that an aggregate is as large as its input. If that estimate is already within the
    broadcast threshold, the table is returned unchanged; otherwise it is materialized.
    """
    return (
        table
        if planned_bytes(table) <= _get_broadcast_threshold(table)
        else materialize(table)
    )
