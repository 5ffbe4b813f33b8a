"""Check that streaming jobs match the batch result regardless of how input is batched or when a run is interrupted."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rentloom.operators.cleaning import clean_listings, compute_floor_plan_medians
from rentloom.plans import streams, streams_sql
from rentloom.sources.schemas import TABLES
from rentloom.storage import files
from rentloom.storage.scratch import get_shared_folder
from tests.comparison import assert_matches_sql


class TwoBatchFeed:
    """A data directory in which one table is randomly split and delivered in two batches."""

    def __init__(self, source_dir: str, work_dir: Path, name: str):
        self.data_dir = work_dir / "data"
        self.output = work_dir / "out"
        self.table = self.data_dir / f"{name}.parquet"
        self.table.mkdir(parents=True)
        for other in set(TABLES) - {name}:
            pq.write_table(
                pq.read_table(f"{source_dir}/{other}.parquet"),
                self.data_dir / f"{other}.parquet",
            )
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        self.halves = [
            source_table.take(shuffled_indices[start::2]) for start in (0, 1)
        ]

    def deliver(self, batch_index: int) -> None:
        pq.write_table(
            self.halves[batch_index], self.table / f"delivery{batch_index}.parquet"
        )

    def run(self, spark, job, **options):
        return job(spark, str(self.data_dir), str(self.output), **options)

    def forget_first_batch(self) -> None:
        """Simulate a crash after the sink wrote the first batch but before Spark committed it to the checkpoint."""
        (commits_dir,) = self.output.glob("streams/*/checkpoint/commits")
        (commits_dir / "0").unlink()
        (commits_dir / ".0.crc").unlink()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_clean_listings", "test_listings"),
        ("stream_station_features", "test_listings"),
        ("stream_building_means", "train_listings"),
        ("stream_monthly_rents", "train_listings"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name, table
):
    feed = TwoBatchFeed(awkward_dir, tmp_path, table)
    job = getattr(streams, name)
    assert feed.run(spark, job).isEmpty()
    feed.deliver(0)
    feed.run(spark, job)
    feed.forget_first_batch()
    feed.deliver(1)
    assert_matches_sql(
        feed.run(spark, job), getattr(streams_sql, name.upper()), awkward_dir
    )


def test_micro_batch_cleans_up_scratch_tables(spark, awkward_dir, tmp_path):
    feed = TwoBatchFeed(awkward_dir, tmp_path, "train_listings")
    scratch_dir = f"{get_shared_folder(spark)}/scratch"
    entries_before = files.list_folder_entries(spark, scratch_dir)
    feed.deliver(0)
    assert feed.run(spark, streams.stream_building_means).count() > 0
    assert files.list_folder_entries(spark, scratch_dir) == entries_before
