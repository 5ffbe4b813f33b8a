"""A persistent table with one row per key and atomic upserts."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentloom.operators.joins import join_null_safe, split_by_bloom_filter
from rentloom.storage import files
from rentloom.storage.scratch import planned_bytes

# Number of key hash buckets. Files are sorted by bucket so that Parquet predicate pushdown can skip other buckets.
NUM_BUCKETS = 4096


class KeyedTable:
    """A merge-on-read table of immutable Parquet parts, with numbered commit files listing the current parts.

    Each write stores its data first and then a single commit file, so a failure at any point leaves either the
    old or the new version. An upsert writes only its own rows. At ``max_parts`` parts, the newest are compacted;
    an older part is included only once the parts after it add up to its size. Superseded parts are retained for
    readers that still reference them. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], max_parts: int = 8
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.max_parts = max_parts

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def deliveries(self) -> list[str]:
        """Return the IDs of the deliveries committed to the table, oldest first."""
        commit = self._latest()
        return commit["deliveries"] if commit else []

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table at its latest commit. Later writes do not affect it.

        Given a materialized ``keys_df``, nearly all rows with other keys are filtered out before any shuffle.
        """
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        parts = self._parts(commit)
        if keys_df is not None:
            buckets = ", ".join(
                str(row[0])
                for row in keys_df.select(self._bucket()).distinct().collect()
            )
            parts = [
                split_by_bloom_filter(
                    part.filter(f"_bucket IN ({buckets or 'NULL'})"), keys_df, self.keys
                )[0]
                for part in parts
            ]
        return self._merged(parts)

    def replace(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Overwrite the table with ``df`` and reset its delivery history."""
        self._commit(df.schema, [self._write(df)], [delivery_id] if delivery_id else [])

    def upsert(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique in ``df``."""
        commit = self._latest()
        if commit is None:
            self.replace(df, delivery_id)
            return
        schema = StructType.fromJson(commit["schema"])
        if df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"expected rows of {schema.simpleString()}, got {df.schema.simpleString()}"
            )
        part_paths = (
            commit["parts"]
            if len(commit["parts"]) < self.max_parts
            else self._compacted(commit)
        )
        self._commit(
            schema,
            [*part_paths, self._write(df)],
            commit["deliveries"] + ([delivery_id] if delivery_id else []),
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), NUM_BUCKETS)

    def _parts(self, commit: dict) -> list[DataFrame]:
        reader = self.spark.read.schema(
            StructType.fromJson(commit["schema"]).add("_bucket", "integer")
        )
        return [
            reader.parquet(f"{self.folder}/{part_path}")
            for part_path in commit["parts"]
        ]

    def _merged(self, parts: Sequence[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = [part.drop("_bucket") for part in parts]
        if not delta_dfs:
            return base_df
        updates_df = self._newest_rows(delta_dfs)
        return join_null_safe(
            base_df, updates_df.select(self.keys), self.keys, "anti"
        ).unionByName(updates_df)

    def _compacted(self, commit: dict) -> list[str]:
        parts = self._parts(commit)
        sizes = list(map(planned_bytes, parts))
        n_retained = next(
            i
            for i, size in enumerate(sizes)
            if size <= sum(sizes[i + 1 :]) or i >= len(sizes) - 2
        )
        return [
            *commit["parts"][:n_retained],
            self._write(self._merged(parts[n_retained:])),
        ]

    def _newest_rows(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        indexed_dfs = [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(delta_dfs)
        ]
        recency_rank = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc("_part"))
        )
        return (
            reduce(DataFrame.union, indexed_dfs)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_part", "_age")
        )

    def _write(self, df: DataFrame) -> str:
        part_path = f"parts/{uuid.uuid4().hex}"
        sorted_df = df.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
        sorted_df.write.parquet(f"{self.folder}/{part_path}")
        return part_path

    def _commit(
        self, schema: StructType, part_paths: list[str], delivery_ids: list[str]
    ) -> None:
        version = (
            max(
                (int(name.removesuffix(".json")) for name in self._commit_names()),
                default=0,
            )
            + 1
        )
        commit = {
            "schema": schema.jsonValue(),
            "parts": part_paths,
            "deliveries": delivery_ids,
        }
        files.write_json(
            self.spark, f"{self.folder}/commits/{version:010d}.json", commit
        )

    def _commit_names(self) -> list[str]:
        return files.list_folder_entries(self.spark, f"{self.folder}/commits")

    def _latest(self) -> dict | None:
        for name in reversed(self._commit_names()):
            if commit := files.read_json(self.spark, f"{self.folder}/commits/{name}"):
                return commit
        return None
