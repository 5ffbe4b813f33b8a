"""The output folder where jobs write their tables, models and reports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentloom.session import run_concurrently, apply_codegen_limits
from rentloom.sources.tables import compute_tables_fingerprint
from rentloom.storage import files
from rentloom.storage.scratch import get_shared_folder


@dataclass(frozen=True)
class Outputs:
    """A job's output folder. Jobs only create or overwrite subfolders that they name explicitly."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "Outputs":
        """Use ``output_dir``, or else a folder under ``spark.checkpoint.dir``.

        That default is shared by the jobs of one application for as long as the input files stay the
        same. Name a folder to resume streams or reuse models across applications.
        """
        if output_dir is None:
            app_id = spark.sparkContext.applicationId
            output_dir = f"{get_shared_folder(spark)}/outputs/{app_id}-{compute_tables_fingerprint(spark, data_dir)}"
        return cls(spark, str(output_dir).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet, overwriting any output with that name, and read it back."""
        with apply_codegen_limits(self.spark):
            df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building and writing it only if no complete copy exists."""
        if files.is_write_complete(self.spark, self.path(name)):
            return self.spark.read.parquet(self.path(name))
        return self.write(name, build_fn())

    def write_all(self, group: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently under one subfolder, and read them back."""
        write_tasks = [
            partial(self.write, f"{group}/{name}", df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))
