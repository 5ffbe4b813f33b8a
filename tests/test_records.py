"""Tests for splitting files into records block by block. All files, including the malformed ones, are synthetic."""

import csv
import io
import json
from itertools import pairwise

import pytest
from hypothesis import given, settings, strategies

from rentloom.sources import records, scanners

SPECIAL_CHAR_TEXT = strategies.text('a ,:"\\[]{}\r\né', max_size=6)
JSON_KEYS = strategies.sampled_from(["features", "type", "links"]) | SPECIAL_CHAR_TEXT
JSON_VALUES = strategies.recursive(
    strategies.none()
    | strategies.integers(0, 9)
    | SPECIAL_CHAR_TEXT
    | strategies.just("FeatureCollection"),
    lambda inner: strategies.lists(inner, max_size=3)
    | strategies.dictionaries(JSON_KEYS, inner, max_size=3),
    max_leaves=8,
)


def point(price, **properties):
    geometry = {"type": "Point", "coordinates": [139.5, 35.5]}
    return {
        "properties": {"L01_006": price, **properties},
        "geometry": geometry,
        "type": "Feature",
    }


POINTS = [point(n, note='"features": [{"type": "\\"]') for n in range(30)]
LINKS = [{"href": f"page[{n}]", "features": [point(-1)], "rel": [n]} for n in range(20)]
MISLEADING_FEATURES = [
    point(n, type="FeatureCollection", features=[point(-1)]) for n in range(30)
]
FILE_CASES = {
    "links after": (
        json.dumps({"type": "FeatureCollection", "features": POINTS, "links": LINKS}),
        POINTS,
    ),
    "links before": (
        json.dumps(
            {"links": LINKS, "features": POINTS, "type": "FeatureCollection"}, indent=1
        ),
        POINTS,
    ),
    "nested": (
        json.dumps(
            {
                "x": {"type": "y", "features": LINKS},
                "type": "FeatureCollection",
                "features": [],
            }
        ),
        [],
    ),
    "escaped": (
        rf'{{"\u0074ype": "FeatureCo\u006Clection", "fe\u0061tures" : {json.dumps(POINTS)}}}',
        POINTS,
    ),
    "per line": ("\n".join(map(json.dumps, MISLEADING_FEATURES)), MISLEADING_FEATURES),
}


def session_with_block_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


@pytest.mark.parametrize("broadcast_limit", [records.MAX_BROADCAST_BLOCKS, 0])
def test_geojson_reader_returns_only_top_level_features(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(records, "MAX_BROADCAST_BLOCKS", broadcast_limit)
    for name, (content, _) in FILE_CASES.items():
        (tmp_path / name).write_text(content)
    actual = records.read_geojson_features(
        session_with_block_size(spark, 1100), str(tmp_path)
    ).collect()
    expected = [
        (name, *numbered)
        for name in sorted(FILE_CASES)
        for numbered in enumerate(FILE_CASES[name][1], 1)
    ]
    assert [
        (name, feature_no, json.loads(text))
        for name, feature_no, text in sorted(actual)
    ] == expected


def test_only_records_spanning_block_boundaries_are_shuffled(
    spark, tmp_path, monkeypatch
):
    rows = [
        [str(n), "line\n" * 2000 if n == 700 else f'say "{n}"'] for n in range(1500)
    ]
    with open(tmp_path / "file.csv", "w", newline="") as file:
        csv.writer(file).writerows(rows)
    calls = []
    original_materialize = records.materialize

    def spy_materialize(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        materialized_df = original_materialize(df)
        calls.append(
            (
                "text" in df.columns,
                "Exchange hashpartitioning" in plan,
                materialized_df.count(),
            )
        )
        return materialized_df

    monkeypatch.setattr(records, "materialize", spy_materialize)
    session = session_with_block_size(spark, 4000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = sorted(records.read_csv_records(session, str(tmp_path)).collect())
    assert [
        (row.record_no, *csv.reader([",".join(row.fields)])) for row in actual
    ] == list(enumerate(rows))
    assert [
        n_rows for has_text, has_shuffle, n_rows in calls if has_text and has_shuffle
    ] == [1]
    assert max(n_rows for has_text, _, n_rows in calls if not has_text) < 12


def split_into_random_chunks(data, text, separator):
    offsets = [
        n + 1
        for n, byte in enumerate(text)
        if byte == ord(separator) and data.draw(strategies.booleans())
    ]
    return [
        text[start:end] for start, end in pairwise(sorted({0, *offsets, len(text)}))
    ]


def reassemble_records(scanner, chunks):
    raw_records = [b""]
    for chunk in chunks:
        first, *rest = scanner.cut(chunk)
        raw_records[-1:] = [raw_records[-1] + first, *rest]
    return [record.decode() for record in raw_records[:-1]]


@settings(deadline=None)
@given(
    strategies.data(),
    strategies.dictionaries(JSON_KEYS, JSON_VALUES),
    strategies.lists(JSON_VALUES, min_size=1, max_size=4),
)
def test_feature_scanner_matches_json_parser_for_any_chunking(
    data, extra_members, features
):
    collection = {**extra_members, "features": features, "type": "FeatureCollection"}
    members = data.draw(strategies.permutations(list(collection.items())))
    chunks = split_into_random_chunks(
        data, json.dumps(dict(members), ensure_ascii=False).encode(), "["
    )
    scanner = scanners.FeatureArrayScanner(
        in_string=False, depth=0, under_features=False
    )
    assert (
        list(map(json.loads, reassemble_records(scanner, chunks))) == features
        and scanner.is_collection
    )

    boundary = data.draw(strategies.integers(0, len(chunks) - 1))
    prefix_stats = scanners.survey_json({"block": 0}, chunks[:boundary])
    first_block = scanners.survey_members(
        {"in_string": False, "depth": 0}, chunks[:boundary]
    )
    state = {
        "in_string": prefix_stats["n_quotes"] % 2 == 1,
        "depth": prefix_stats["rises"][0],
    }
    second_block = scanners.survey_members(state, chunks[boundary:])
    assert first_block["n_members"][0] + second_block["n_members"][
        bool(first_block["ends_under_features"])
    ] == len(features)
    assert (
        state["depth"]
        + scanners.survey_json({"block": 1}, chunks[boundary:])["rises"][
            state["in_string"]
        ]
        == 0
    )


@given(
    strategies.data(), strategies.lists(strategies.lists(SPECIAL_CHAR_TEXT, max_size=3))
)
def test_csv_scanner_matches_csv_reader_for_any_chunking(data, rows):
    csv.writer(buffer := io.StringIO()).writerows(rows)
    chunks = split_into_random_chunks(data, buffer.getvalue().encode(), "\n")
    expected = list(filter(None, rows))
    assert (
        list(csv.reader(reassemble_records(scanners.CsvScanner(is_open=False), chunks)))
        == expected
    )
    assert scanners.survey_csv({}, chunks)["n_ended"][0] == len(expected)


def test_raises_if_block_changes_between_passes():
    block = {
        "file_name": "a.csv",
        "first_no": 0,
        "in_string": False,
        "is_last": False,
        "n_bytes": 4,
    }
    with pytest.raises(RuntimeError, match="changed while it was read"):
        list(scanners.cut_csv(block, [b"a,b\nc,d\n"]))
