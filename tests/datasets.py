"""Builders for small test input tables. All values, including the invalid ones, are synthetic."""

import json
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rentloom.sources.schemas import SCHEMAS, TABLES

NAN, INF = math.nan, math.inf

COVARIATES = """
    floor_area rooms age_years storey storeys is_low_rise common_fee station_metres stations_near daily_riders
    land_price has_auto_lock has_lift has_separate_bath has_parking has_garden has_air_con has_paw_wash
    is_corner is_reformed
""".split()
STUDY_COLUMNS = [
    "study_id",
    "money_per_1m2",
    "money_room",
    "pet_allowed",
    "single_only",
    *COVARIATES,
]

TOWN_COORDINATES = [(139.70, 35.68), (120.0, 20.0), (154.99, 49.99), (130.0, 33.0)]


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    if name in SCHEMAS:
        return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    fields = [
        (column, pa.float64() if column == "floor_area" else pa.int64())
        for column in STUDY_COLUMNS
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_listings(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a training listings DataFrame from equal-length columns, with sequential IDs starting at 0."""
    rows = [
        dict(zip(columns, row), listing_id=i)
        for i, row in enumerate(zip(*columns.values(), strict=True))
    ]
    return table(spark, "train_listings", rows)


def values(df: DataFrame, column: str, order_by: str = "listing_id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1, size: int = 400) -> str:
    """Write tables with nulls, duplicates, ties, boundary values and key skew (a third of the rows share one key)."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        train_listings=_listings(rng, size),
        test_listings=_listings(rng, size // 2),
        submission_template=[
            {"listing_id": i * 7 - 90} for i in rng.sample(range(size), size // 2)
        ],
        rent_corrections=_generate_rule_rows(rng, size // 5),
        tag_master=TAGS,
        station_lines=_generate_station_rows(rng, size // 5),
        land_national=_generate_land_price_rows(rng, size // 5, "L01_006"),
        land_prefectural=_generate_land_price_rows(rng, size // 6, "L02_006"),
        pet_study=generate_study_rows(rng, size),
    )


BUILDINGS = ["a1", "A1", "a1 ", "", "ａ１", "😀", "it's", *[f"b{i}" for i in range(40)]]
RENTS = [
    -1005,
    0,
    5000,
    50_000,
    50_005,
    150_000,
    250_000,
    400_000,
    500_000,
    500_005,
    1_500_000,
    3_499_999,
]
MONTHS = [
    None,
    0,
    -202001,
    2019,
    100001,
    158210,
    195901,
    195902,
    202000,
    202001,
    202002,
    202013,
    202201,
    999912,
]

TAGS = [
    dict(zip(("tag_id", "tag_name", "scope_note"), tag))
    for tag in [
        ("310101", "浴室1.6×1.8M", "棟に紐づくもの"),
        ("010122", 'back`quote, "it\'s" ', "棟に紐づくもの"),
        ("220101", "Net", "戸に紐づくもの"),
        ("220201", "NET", "戸に紐づくもの"),
        ("110101", "Net", None),
        ("110201", "a\\b {0} %s", "棟に紐づくもの "),
        ("999901", "unused", ""),
    ]
]
PACKED_TAGS = [
    None,
    "",
    "310101/220101",
    "310101220201",
    "110101,110101 110201",
    "３１０１０１",
    "31010/1",
    "777777",
]


def _random_point_near(
    rng: random.Random, center: tuple[float, float]
) -> tuple[float, float]:
    return center[0] + round(rng.uniform(-0.005, 0.02), 5), center[1] + round(
        rng.uniform(-0.005, 0.02), 5
    )


def _listings(rng: random.Random, size: int) -> list[dict]:
    areas = [
        None,
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -20.25,
        0.04,
        20.0,
        20.25,
        25.0,
        30.0,
        400.0,
        401.0,
        1000.0,
        1001.0,
    ]
    edge_case_coords = [
        (None, None),
        (NAN, 35.0),
        (0.0, -0.0),
        (35.68, 139.7),
        (139.7, None),
        (INF, 35.0),
        (120.0, 20.0),
    ]
    building_coords = {
        name: [_random_point_near(rng, TOWN_COORDINATES[i % 4]) for _ in range(2)]
        for i, name in enumerate([*BUILDINGS, None])
    }
    rows = []
    for i in range(size):
        building_id = "a1" if i % 3 == 0 else rng.choice(list(building_coords))
        lon, lat = rng.choice(
            edge_case_coords if rng.random() < 0.15 else building_coords[building_id]
        )
        choices = {
            "money_room": [
                None,
                3_500_000,
                *RENTS,
                *rng.sample(range(40_000, 90_000), 8),
            ],
            "unit_area": [*areas, *[round(rng.uniform(15, 80), 2) for _ in range(8)]],
            "house_area": areas,
            "floor_plan_code": [None, -1, -100, 0, 110, 110, 110, 250, 1000 + i],
            "target_ym": MONTHS,
            "year_built": MONTHS,
            "addr1_1": [None, 13, 13, 14],
            "addr1_2": [None, 101, 102],
            "floor_count": [None, -1, 0, 10, 11, 20, 21, 59, 60],
            "basement_floor_count": [None, -1, 0, 1, 2, 4, 5],
            "unit_count": [None, 21, 22, 500],
            "room_floor": [None, 1, 2, 9],
            "walk_distance1": [None, NAN, INF, 80.0, 800.0],
            "management_association_flg": [None, 0, 1, 2, 3],
            "house_kanrinin": [None, 0, 1, 5, 6],
            "usable_status": [None, 0, 1, 3, 4],
            "bukken_type": [None, 0, 3101, 3102],
            "building_structure": [None, 0, 1, -7, 10**12 + i],
            "money_kyoueki": [
                None,
                -30_001,
                0,
                29_999,
                30_000,
                199_999,
                200_000,
                10**15 + 7,
            ],
            "free_rent_duration": [None, NAN, -INF, -1.0, 6.0, 6.5],
            "reform_date": [None, None, None, "", "不明"],
            **dict.fromkeys(
                ["building_tag_id", "unit_tag_id", "statuses"], PACKED_TAGS
            ),
            "empty_contents": [
                None,
                "",
                " ",
                ' a,"b"\\\n😀 ',
                "one\r\ntwo",
                "#",
                "null",
            ],
        }
        row = {name: rng.choice(options) for name, options in choices.items()}
        rows.append(
            {
                **row,
                "listing_id": i * 7 - 90,
                "building_id": building_id,
                "lon": lon,
                "lat": lat,
            }
        )
    return rows


def _generate_rule_rows(rng: random.Random, size: int) -> list[dict]:
    rules = [
        {
            "building_id": (
                "a1" if i % 3 == 0 else rng.choice([*BUILDINGS[1:], "absent"])
            ),
            "fix_kind": rng.choice(
                ["divide_10", "minus_100000", "drop", "times_10", "DROP", "other"]
            ),
            "rent_equals": rng.choice(
                RENTS if i % 3 == 0 else [None, None, 50_000, 150_000]
            ),
            "rent_above": rng.choice([None, 50_000, 400_000, 2**63 - 1]),
        }
        for i in range(size)
    ]
    return rules + rules[:5]


def _generate_station_rows(rng: random.Random, size: int) -> list[dict]:
    rows = []
    for i in range(size):
        group = 0 if i % 3 == 0 else rng.randrange(30)
        a, b, c = (
            list(_random_point_near(rng, TOWN_COORDINATES[group % 4])) for _ in range(3)
        )
        invalid_lines = [
            None,
            [],
            [a],
            [a, None],
            [a, [139.7]],
            [a, [NAN, 35.0]],
            [a, [0.0, 0.0]],
            [a, [None, 35.0]],
        ]
        valid_lines = [[a, a], [a, b], [a, a, b, b, c], [a, b, a], [[*a, 12.5], c, b]]
        rows.append(
            {
                "s12_001g": {1: None, 2: "", 4: "ａ", 8: "😀"}.get(
                    group, f"{group:03d}"
                ),
                "s12_001": rng.choice([None, "", "East", "east", "東", "😀", "～"]),
                "s12_001c": rng.choice([None, "01", "010", "1"]),
                "s12_053": rng.choice([None, -5, 0, rng.randrange(100_000)]),
                "coordinates": rng.choice(
                    invalid_lines if rng.random() < 0.25 else valid_lines
                ),
            }
        )
    return rows + rows[:4]


def _generate_land_price_rows(
    rng: random.Random, size: int, price_key: str
) -> list[dict]:
    rows = []
    for i in range(size):
        point = (
            [139.705, 35.685]
            if i % 3 == 0
            else list(_random_point_near(rng, rng.choice(TOWN_COORDINATES)))
        )
        coord_choices = [
            *[point] * 8,
            [*point, 3.5],
            [*point, "high"],
            point[:1],
            [0, 0],
            list(map(str, point)),
            [point],
        ]
        price = rng.choice(
            [
                *rng.sample(range(10_000, 900_000), 8),
                None,
                "98000",
                98000.0,
                True,
                -3,
                [1],
            ]
        )
        feature = {
            "properties": {
                rng.choice([*[price_key] * 9, price_key.lower()]): price,
                "name": '東京 "1"',
            },
            "geometry": rng.choice(
                [*[{"coordinates": rng.choice(coord_choices)}] * 9, None]
            ),
        }
        text = json.dumps(feature, sort_keys=i % 2 == 0, indent=rng.choice([None, 1]))
        malformed = [
            text[:-1],
            text[:40],
            text + "}",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
            "",
        ]
        rows.append(
            {
                "feature_no": i * 3,
                "feature": rng.choice(malformed) if rng.random() < 0.15 else text,
            }
        )
    rng.shuffle(rows)
    return rows


def generate_study_rows(rng: random.Random, size: int) -> list[dict]:
    rows = []
    for study_id in rng.sample(range(-10, 3 * size), size):
        treatment = rng.choice([0, 0, 0, 0, 0, 1, 1, 1, 2])
        rows.append(
            {
                **{name: rng.randrange(2) for name in COVARIATES},
                "study_id": study_id,
                "money_per_1m2": rng.randrange(1000, 4000),
                "pet_allowed": treatment,
                "floor_area": (
                    rng.choice([NAN, INF, -INF])
                    if rng.random() < 0.05
                    else rng.uniform(15, 90)
                ),
                "rooms": rng.choice([1, 1, 2, 3, 9]),
                "age_years": rng.randrange(-1, 12),
                "station_metres": rng.choice([0, 1000]),
                "daily_riders": rng.randrange(3_000_000),
                "land_price": rng.choice([0, 25_000, 50_000]),
                "common_fee": 10**9 + rng.randrange(5000),
                "has_paw_wash": int(treatment == 1 and rng.random() < 0.2),
                "is_reformed": 7,
            }
        )
    return rows
