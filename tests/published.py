"""Compute the expected records for an ingested source file using Python's standard library parsers."""

import csv
import io
import json
import re
from decimal import Decimal

from rentloom.sources.land import PRICE_PROPERTIES
from rentloom.sources.schemas import SCHEMAS

SHARED_COLUMNS = {
    field.name: field.dataType.simpleString() for field in SCHEMAS["test_listings"][1:]
}
SOURCE_SPECIFIC_COLUMNS = {"train": "money_room", "test": "index"}


def _parse_value(text: str, data_type: str):
    if data_type == "string" or not text:
        return text or None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    number = Decimal(text)
    if data_type == "double":
        return float(number)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def _listings(content: str, source_specific_column: str) -> list[tuple]:
    column_types = {source_specific_column: "bigint", **SHARED_COLUMNS}
    reader = csv.DictReader(io.StringIO(content, newline=""))
    records = []
    for raw_row in reader if set(column_types) <= set(reader.fieldnames or ()) else ():
        parsed_row = {
            name: _parse_value(raw_row[name], data_type)
            for name, data_type in column_types.items()
        }
        n_non_null = sum(value is not None for value in parsed_row.values())
        selected_values = map(
            parsed_row.get,
            ("money_room", "building_id", "lon", "lat", "empty_contents"),
        )
        records.append(
            (
                *selected_values,
                n_non_null,
                sum(raw_row[name] != "" for name in column_types) - n_non_null,
            )
        )
    return records


def _parse_json_or_empty(text: str) -> dict:
    try:
        return json.loads(text)
    except ValueError:
        return {}


def _extract_points(content: str, price_property: str) -> list[tuple]:
    features = _parse_json_or_empty(content).get(
        "features",
        [_parse_json_or_empty(line) for line in content.split("\n") if line.strip()],
    )
    return [
        (
            (feature.get("properties") or {}).get(price_property),
            None,
            *(feature.get("geometry") or {"coordinates": [None, None]})["coordinates"][
                :2
            ],
            *[None] * 3,
        )
        for feature in features
    ]


def reference_records(file_no: int, dataset: str, content: str) -> list[tuple]:
    content, records = content.removeprefix("\ufeff"), []
    if dataset in SOURCE_SPECIFIC_COLUMNS:
        records = _listings(content, SOURCE_SPECIFIC_COLUMNS[dataset])
    elif dataset in PRICE_PROPERTIES:
        records = _extract_points(content, PRICE_PROPERTIES[dataset])
    return [(file_no, n, *record) for n, record in enumerate(records, 1)] or [
        (file_no, 0, *[None] * 7)
    ]
