"""Declared schemas of the input tables. Amounts are in yen, areas in square metres, distances in metres."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Columns shared by the training and test listings, in feed order.
_LISTING_COLUMNS = {
    "target_ym": LONG,
    "building_id": TEXT,
    "building_status": LONG,
    "building_type": LONG,
    "building_name": TEXT,
    "unit_count": LONG,
    "full_address": TEXT,
    "building_structure": LONG,
    "floor_count": LONG,
    "basement_floor_count": LONG,
    "land_youto": LONG,
    "land_toshi": LONG,
    "land_road_cond": LONG,
    "land_seigen": TEXT,
    "building_area_kind": LONG,
    "management_form": LONG,
    "management_association_flg": LONG,
    "room_floor": LONG,
    "balcony_area": DOUBLE,
    "dwelling_unit_window_angle": LONG,
    "snapshot_create_date": TEXT,
    "new_date": TEXT,
    "snapshot_modify_date": TEXT,
    "timelimit_date": TEXT,
    "flg_open": LONG,
    "flg_own": LONG,
    "bukken_type": LONG,
    "empty_number": TEXT,
    "empty_contents": TEXT,
    "walk_distance1": DOUBLE,
    "flg_new": LONG,
    "house_kanrinin": LONG,
    "money_kyoueki": LONG,
    "money_sonota_str1": TEXT,
    "money_sonota1": LONG,
    "money_sonota_str2": TEXT,
    "money_sonota2": LONG,
    "money_sonota_str3": TEXT,
    "money_sonota3": LONG,
    "parking_money": LONG,
    "parking_money_tax": LONG,
    "parking_kubun": LONG,
    "parking_distance": DOUBLE,
    "parking_memo": TEXT,
    "genkyo_code": LONG,
    "usable_status": LONG,
    "usable_date": LONG,
    "school_ele_distance": DOUBLE,
    "school_jun_distance": DOUBLE,
    "convenience_distance": DOUBLE,
    "super_distance": DOUBLE,
    "hospital_distance": DOUBLE,
    "park_distance": DOUBLE,
    "drugstore_distance": DOUBLE,
    "bank_distance": DOUBLE,
    "shopping_street_distance": DOUBLE,
    "free_rent_duration": DOUBLE,
    "free_rent_gen_timing": LONG,
    "year_built": LONG,
    "lon": DOUBLE,
    "lat": DOUBLE,
    "addr1_1": LONG,
    "addr1_2": LONG,
    "unit_area": DOUBLE,
    "house_area": DOUBLE,
    "floor_plan_code": LONG,
    "reform_exterior": TEXT,
    "reform_exterior_other": TEXT,
    "reform_exterior_date": TEXT,
    "reform_common_area": TEXT,
    "reform_common_area_date": TEXT,
    "reform_date": TEXT,
    "reform_place": TEXT,
    "reform_place_other": TEXT,
    "reform_wet_area": TEXT,
    "reform_wet_area_other": TEXT,
    "reform_wet_area_date": TEXT,
    "reform_interior": TEXT,
    "reform_interior_other": TEXT,
    "reform_interior_date": TEXT,
    "reform_etc": TEXT,
    "renovation_date": TEXT,
    "renovation_etc": TEXT,
    "unit_tag_id": TEXT,
    "building_tag_id": TEXT,
    "statuses": TEXT,
}

# Map the station layer's field codes to readable names and types: five station attributes, then four
# fields per year starting at s12_034.
_YEARLY_STATION_FIELDS = [
    (f"{measure}{year}", data_type)
    for year in range(2018, 2023)
    for measure, data_type in {
        "dup": LONG,
        "data": LONG,
        "remarks": TEXT,
        "count": LONG,
    }.items()
]
STATION_FIELDS = {
    "s12_001": ("station_name", TEXT),
    "s12_001c": ("station_code", TEXT),
    "s12_001g": ("station_group", TEXT),
    "s12_002": ("operate", TEXT),
    "s12_003": ("route_name", TEXT),
    **{
        f"s12_{number:03d}": field
        for number, field in enumerate(_YEARLY_STATION_FIELDS, start=34)
    },
}

SCHEMAS = {
    "train_listings": _build_schema(
        listing_id=LONG, money_room=LONG, **_LISTING_COLUMNS
    ),
    "test_listings": _build_schema(listing_id=LONG, **_LISTING_COLUMNS),
    "submission_template": _build_schema(listing_id=LONG, placeholder=LONG),
    "rent_corrections": _build_schema(
        building_id=TEXT, fix_kind=TEXT, rent_equals=LONG, rent_above=LONG
    ),
    "tag_master": _build_schema(tag_id=TEXT, tag_name=TEXT, scope_note=TEXT),
    "letting_terms": _build_schema(listing_id=LONG, term_tag_id=TEXT),
    "station_lines": _build_schema(
        **{code: data_type for code, (_, data_type) in STATION_FIELDS.items()},
        coordinates=ArrayType(ArrayType(DOUBLE)),
    ),
    "land_national": _build_schema(feature_no=LONG, feature=TEXT),
    "land_prefectural": _build_schema(feature_no=LONG, feature=TEXT),
}

# The study table has no declared schema: any column without another role is a covariate.
STUDY_TABLE = "pet_study"
TABLES = (*SCHEMAS, STUDY_TABLE)
