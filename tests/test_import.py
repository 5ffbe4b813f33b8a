"""Tests for importing raw files from multiple sources. All files, including the malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest

from rentloom.plans.importing import FEEDS, import_raw_files
from tests.published import SHARED_COLUMNS, reference_records

SOURCES = {
    **dict(zip(("train", "test", "national", "prefectural"), FEEDS)),
    "other": "other",
}
EDGE_CASE_TEXTS = [
    "",
    " a ",
    'say "hi"',
    '"',
    "back\\",
    "a,b",
    "two\nlines",
    "\r\n\r\n",
    '\n"\n',
    "}]{[",
    "😀 ",
]
EDGE_CASE_NUMBERS = [
    "",
    "7",
    "-3.0",
    "12.7",
    "280,800",
    "１２",
    "NaN",
    "-",
    "9" * 20,
    "5\n",
]


def generate_listing_csv(rng, columns, n_records, **dialect):
    columns, buffer = rng.sample(columns, len(columns)), io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(columns)
    writer.writerows(
        [
            rng.choice(
                EDGE_CASE_TEXTS
                if SHARED_COLUMNS.get(name) == "string"
                else EDGE_CASE_NUMBERS
            )
            for name in columns
        ]
        for _ in range(n_records)
    )
    return buffer.getvalue()


def generate_published_files():
    rng = random.Random(0)
    train_columns = ["money_room", "staff_memo", *SHARED_COLUMNS]
    features = [
        {
            "properties": {
                "L01_006": n,
                "L02_006": -n,
                "note": rng.choice(EDGE_CASE_TEXTS),
            },
            "geometry": rng.choice([None, {"coordinates": [139.5, n]}]),
            "type": "Feature",
        }
        for n in range(400)
    ]
    lines = list(map(json.dumps, features))
    collection = {
        "crs": {"properties": {"name": "x"}},
        "bbox": [1, 2],
        "features": features,
        "type": "FeatureCollection",
        "z": {},
    }
    return [
        (
            "train",
            "\ufeff"
            + generate_listing_csv(rng, train_columns, 120, quoting=csv.QUOTE_ALL),
        ),
        (
            "train",
            generate_listing_csv(rng, train_columns, 40, lineterminator="\n")[:-1],
        ),
        ("train", generate_listing_csv(rng, train_columns[:-1], 2)),
        ("train", generate_listing_csv(rng, train_columns, 0)),
        ("train", ""),
        ("test", generate_listing_csv(rng, ["index", *SHARED_COLUMNS], 3) + "\r\n"),
        ("national", json.dumps(collection)),
        ("national", "\ufeff" + json.dumps(collection, indent=1, ensure_ascii=False)),
        ("national", "\n \n" + "\r\n\n".join(lines) + "\n"),
        ("prefectural", "\n".join(lines[7][:end] for end in range(1, len(lines[7])))),
        ("prefectural", lines[1]),
        ("prefectural", '{"type": "FeatureCollection", "features": []}'),
        ("other", "a,b\n1,2\n"),
    ]


def test_imports_files_split_across_tasks_and_reports_errors(spark, tmp_path):
    expected = []
    for file_no, (dataset, content) in enumerate(generate_published_files(), 5):
        source_dir = tmp_path / "raw" / SOURCES[dataset]
        source_dir.mkdir(parents=True, exist_ok=True)
        (source_dir / f"{file_no}.a+b 100%").write_bytes(content.encode())
        expected += reference_records(file_no, dataset, content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    records = sorted(
        map(
            tuple,
            import_raw_files(session, f"{tmp_path}/raw", f"{tmp_path}/out").collect(),
        )
    )
    assert records == expected

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert dict(
        read_output("reports/unusable_files").select("file_no", "reason").collect()
    ) == {
        7: "lacks statuses",
        8: "no records",
        9: "no records",
        16: "no records",
        17: "unknown dataset",
    }
    bad_values = read_output("reports/bad_values").collect()
    assert len(bad_values) == sum(record[-1] or 0 for record in expected)
    assert {
        row.raw_text for row in bad_values if row.column_name == "money_room"
    } == set(EDGE_CASE_NUMBERS[3:])
    ordered_df = read_output("train_listings.parquet").orderBy("file_no", "record_no")
    assert [row.listing_id for row in ordered_df.collect()] == list(range(160))


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        (
            "rent_corrections.csv",
            'building_id,fix_kind,rent_equals,rent_above\na,drop,"280,800",\n',
            "'280,800' as rent_equals",
        ),
        (
            "rent_corrections.csv",
            "building_id,fix_kind,rent_equals,rent_above\na,drop\n",
            "'a,drop' as a record",
        ),
        ("land_national.geojson", '{"type": "FeatureCollection"}', "1 unusable files"),
    ],
)
def test_import_fails_on_malformed_rule_or_unusable_file_in_strict_mode(
    spark, tmp_path, name, content, message
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / name).write_text(content)
    with pytest.raises(ValueError, match=message):
        import_raw_files(
            spark, f"{tmp_path}/raw", f"{tmp_path}/out", strict=name.startswith("land")
        )
