import pytest
from pyspark.sql import functions as F

from rentloom.operators.incremental import Months, merge_totals, with_merge_result
from rentloom.plans import deliveries, deliveries_sql
from rentloom.storage import files
from rentloom.storage.keyed_table import KeyedTable
from tests.comparison import assert_matches_sql
from tests.datasets import write_tables


def rows(spark, values_by_key):
    return spark.createDataFrame(list(values_by_key.items()), "key string, value int")


def test_upsert_replaces_whole_rows_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    expected = {}
    for updates in (
        {"a": 1, None: 1},
        {"a": None, "b": 2},
        {"b": 3, None: 3},
        {"c": 4},
        {"a": 5},
    ):
        table.upsert(rows(spark, updates))
        expected.update(updates)
        assert sorted(table.read().collect(), key=repr) == sorted(
            rows(spark, expected).collect(), key=repr
        )


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(spark, {"a": 1}), "first")

    def write_partial_commit(_spark, path, _content):
        with open(path, "w") as commit_file:
            commit_file.write('{"parts": [')
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", write_partial_commit)
        table.upsert(rows(spark, {"a": 2, "b": 2}), "second")
    assert (dict(table.read().collect()), table.deliveries()) == ({"a": 1}, ["first"])

    table.upsert(rows(spark, {"a": 2, "b": 2}), "second")
    assert (dict(table.read().collect()), table.deliveries()) == (
        {"a": 2, "b": 2},
        ["first", "second"],
    )


def test_upsert_rejects_schema_mismatch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(spark, {"a": 1}))
    with pytest.raises(ValueError, match="expected rows of"):
        table.upsert(rows(spark, {"a": 1}).drop("value"))


def test_merge_totals_is_idempotent_per_delivery(spark, tmp_path):
    def make_totals(*records):
        return spark.createDataFrame(
            list(records), "cell string, n_labels bigint, label_sum bigint"
        )

    table = KeyedTable(spark, str(tmp_path), ["cell"])
    derived_columns = {"mean": F.expr("label_sum / n_labels")}
    merge_totals(
        table, make_totals(("old", 1, 10), ("both", 1, 10)), derived_columns, "history"
    )
    for _ in range(2):
        merge_totals(
            table,
            make_totals(("both", 2, 50), ("new", 1, 7)),
            derived_columns,
            "january",
        )
    assert set(with_merge_result(table.read(), "january").collect()) == {
        ("old", 1, 10, 10.0, "unchanged"),
        ("both", 3, 60, 20.0, "updated"),
        ("new", 1, 7, 7.0, "inserted"),
    }


@pytest.mark.parametrize("name", ["encoding_table_merge", "building_feature_upsert"])
def test_merge_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    job = getattr(deliveries, name)
    job(spark, awkward_dir, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)),
        getattr(deliveries_sql, name.upper()),
        awkward_dir,
    )
    assert set(tmp_path.rglob("*")) == paths_before


def test_merge_counts_each_month_once_and_rejects_overlapping_or_changed_months(
    spark, tmp_path
):
    base_listing = {
        "building_id": "a",
        "money_room": 1000,
        "unit_area": 10.0,
        "lon": 139.7,
        "lat": 35.7,
    }
    listings = [
        {**base_listing, "listing_id": n, "target_ym": month}
        for n, month in enumerate([None, 202112, 202201, 202204, 202207])
    ]

    def run_merge(n_listings, *months):
        data_dir = write_tables(tmp_path / "data", train_listings=listings[:n_listings])
        return (
            deliveries.encoding_table_merge(
                spark, data_dir, str(tmp_path / "out"), months
            )
            .first()
            .n_labels
        )

    assert run_merge(3, Months(202201), Months(202201)) == 3
    assert run_merge(5, Months(202202, 202206), Months(202207)) == 5
    with pytest.raises(ValueError, match="overlap the merged months 202202..202206"):
        run_merge(5, Months(202204))
    listings.append({**base_listing, "listing_id": 5, "target_ym": 202207})
    for months in (Months(202207), Months(202208)):
        with pytest.raises(ValueError, match="202207..202207 have changed"):
            run_merge(6, months)


def test_small_upserts_and_lookups_do_not_rewrite_or_return_the_full_table(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    table.upsert(
        spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    for value in range(4):
        table.upsert(rows(spark, {"7": value}))
    assert table.read(rows(spark, {"7": 0, "8": 0, "new": 0})).orderBy(
        "key"
    ).collect() == [("7", 3), ("8", 8)]
    assert (
        table.read().count() == 50_000
        and spark.read.parquet(f"{tmp_path}/parts/*").count() < 50_010
    )
