import csv
import functools
import inspect
import json

import pyarrow.parquet as pq
import pytest

from rentloom import cli
from rentloom.cli import find_jobs, main
from rentloom.operators.incremental import Months
from rentloom.sources.raw_files import read_strict_csv
from rentloom.sources.schemas import SCHEMAS
from tests.comparison import assert_same_rows


def write_published_csv(path, table):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
        writer.writerow(["unused", *table.column_names])
        writer.writerows([1, *row.values()] for row in table.to_pylist())


def write_feature_collection(path, features):
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )


def test_raw_file_import_is_lossless(spark, awkward_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    tables_dir = tmp_path / "tables"
    raw_dir.mkdir()
    train, test, tags = (
        pq.read_table(f"{awkward_dir}/{name}.parquet")
        for name in ("train_listings", "test_listings", "tag_master")
    )
    write_published_csv(raw_dir / "train.csv", train.drop_columns("listing_id"))
    write_published_csv(
        raw_dir / "test.csv", test.rename_columns({"listing_id": "index"})
    )
    write_published_csv(
        raw_dir / "tag_master.csv", tags.rename_columns(["タグID", "タグ内容", "補足"])
    )
    (raw_dir / "submission_template.csv").write_text("7,100\n")
    (raw_dir / "pet_study.csv").write_text(
        "ペット可否,area\n1,20.5\n0,30\n", encoding="utf-8"
    )
    line = [[139.7, 35.6], [140, 36]]
    station = {
        "properties": {"S12_001g": "0012", "S12_053": 250.0},
        "geometry": {"coordinates": line},
    }
    write_feature_collection(raw_dir / "stations.geojson", [station])
    points = [
        {"properties": {"L01_006": price}, "geometry": None} for price in range(300)
    ]
    write_feature_collection(raw_dir / "land_national.geojson", points)

    main(
        [
            "import_raw_files",
            "--data",
            str(raw_dir),
            "--output",
            str(tables_dir),
            "--show",
            "0",
            "--lossless",
            "--strict",
        ]
    )

    def read_imported(name):
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        return df.select(SCHEMAS[name].names) if name in SCHEMAS else df

    assert_same_rows(
        read_imported("train_listings").toArrow(),
        train.set_column(0, "listing_id", [range(len(train))]),
    )
    assert_same_rows(read_imported("test_listings").toArrow(), test)
    assert_same_rows(read_imported("tag_master").toArrow(), tags)
    assert read_imported("submission_template").collect() == [(7, 100)]
    assert sorted(read_imported("pet_study").collect()) == [(0, 1, 20.5), (1, 0, 30.0)]
    assert read_imported("station_lines").select(
        "s12_001g", "s12_053", "coordinates"
    ).collect() == [("0012", 250, line)]
    assert [
        json.loads(row.feature)
        for row in sorted(read_imported("land_national").collect())
    ] == points


def test_strict_csv_rejects_missing_schema_column(spark, tmp_path):
    (tmp_path / "rules.csv").write_text("building_id,fix_kind,rent_equals\na,drop,\n")
    with pytest.raises(ValueError, match="rent_above"):
        read_strict_csv(spark, str(tmp_path / "rules.csv"), SCHEMAS["rent_corrections"])


def test_cli_passes_options_to_job_and_writes_result(
    spark, awkward_dir, tmp_path, capsys
):
    main(
        [
            "group_kfold",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--n-folds",
            "3",
        ]
    )
    assert set(pq.read_table(tmp_path / "results/group_kfold")["fold"].to_pylist()) == {
        0,
        1,
        2,
    }
    assert "building_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "encoding_table_merge --months 202201..202203 202204",
            {"months": [Months(202201, 202203), Months(202204)]},
        ),
        (
            "pet_weighting_study --no-balanced --clip 0.1:0.9",
            {"balanced": False, "clip": (0.1, 0.9)},
        ),
    ],
)
def test_compound_options_are_parsed(spark, tmp_path, monkeypatch, command, expected):
    name, *options = command.split()
    captured_kwargs = {}

    @functools.wraps(find_jobs()[name])
    def fake_job(session, **kwargs):
        captured_kwargs.update(kwargs)
        return session.range(1)

    monkeypatch.setattr(cli, "find_jobs", lambda: {name: fake_job})
    main([name, "--data", "none", "--output", str(tmp_path), "--show", "0", *options])
    assert {option: captured_kwargs[option] for option in expected} == expected


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) < set(capsys.readouterr().out.split())
