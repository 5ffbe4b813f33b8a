"""Incremental table updates that merge one delivery at a time without reprocessing history.

Merges are idempotent: a delivery that is already merged is skipped. Every stored row records the first and
last delivery that wrote to it.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geometry import has_valid_location
from rentloom.functions.hexagons import cell_column, with_hex_cells
from rentloom.operators.joins import join_null_safe
from rentloom.operators.land_prices import (
    join_land_prices,
    compute_building_land_prices,
)
from rentloom.operators.neighbours import PointGrid
from rentloom.operators.stations import (
    join_station_features,
    compute_building_stations,
    with_access_score,
)
from rentloom.session import run_concurrently
from rentloom.settings import LABEL
from rentloom.storage.keyed_table import KeyedTable
from rentloom.storage.scratch import materialize

ENCODED_CELL = cell_column(7)
DELIVERY_COLUMNS = ("first_delivery", "last_delivery")


class Months(NamedTuple):
    """An inclusive range of months. A range without a ``first`` month also includes undated listings."""

    first: int | None
    last: int | None = None

    @classmethod
    def parse(cls, text: str) -> "Months":
        """Parse a range such as '202201..202206'. Either bound may be omitted."""
        return cls(*[int(month) if month else None for month in text.split("..")])

    def __str__(self) -> str:
        return "..".join("" if month is None else str(month) for month in self)

    def holds(self) -> Column:
        """Return a predicate that matches listings in this range. ``last`` must be set."""
        month = F.col("target_ym")
        return (
            month.isNull() | (month <= self.last)
            if self.first is None
            else month.between(self.first, self.last)
        )

    def overlaps(self, other: "Months") -> bool:
        """Return whether the two ranges overlap. Both must have ``last`` set."""
        return all(
            a.first is None or a.first <= b.last
            for a, b in ((self, other), (other, self))
        )


def build_delivery_name(table: KeyedTable, listings: DataFrame, months: Months) -> str:
    """Build the delivery name from the month range and a checksum of the listings in it.

    Merged sums cannot be rolled back, so this raises ``ValueError`` if the range overlaps a different merged range,
    or if the rows of a merged range have changed. Merged ranges may be absent from ``listings`` altogether.
    """
    merged = {Months.parse(name.split()[0]): name for name in table.deliveries()}
    if overlapping := [
        str(other) for other in merged if other != months and other.overlaps(months)
    ]:
        raise ValueError(
            f"the months {months} overlap the merged months {', '.join(overlapping)}"
        )
    ranges = list(dict.fromkeys([*merged, months]))
    checksums = listings.agg(
        *[
            F.hex(F.bit_xor(F.when(period.holds(), F.xxhash64(*listings.columns))))
            for period in ranges
        ]
    ).first()
    names = {
        period: f"{period} {checksum}"
        for period, checksum in zip(ranges, checksums)
        if checksum
    }
    if changed := [
        str(period)
        for period, name in names.items()
        if merged.get(period, name) != name
    ]:
        raise ValueError(
            f"the listings of {', '.join(changed)} have changed since they were merged; build a new table"
        )
    return merged.get(months) or names.get(months, f"{months} empty")


def merge_totals(
    table: KeyedTable,
    totals: DataFrame,
    derived_cols: Mapping[str, Column],
    delivery: str,
) -> None:
    """Add a delivery's per-key counts and sums to the stored totals, and recompute ``derived_cols``."""
    if delivery not in table.deliveries():
        additive_cols = [name for name in totals.columns if name not in table.keys]
        table.upsert(
            _add_stored_amounts(table, totals, delivery, additive_cols).withColumns(
                derived_cols
            ),
            delivery,
        )


def merge_labels(table: KeyedTable, labelled: DataFrame, delivery: str) -> None:
    """Merge labelled listings into the ``ENCODED_CELL`` target encoding. Cells are computed once per location."""
    locations = labelled.filter(
        has_valid_location() & F.col(LABEL).isNotNull()
    ).groupBy("lon", "lat")
    cells = with_hex_cells(
        locations.agg(F.count("*").alias("n"), F.sum(LABEL).alias("total")), [7]
    )
    totals = cells.groupBy(ENCODED_CELL).agg(
        F.sum("n").alias("n_labels"), F.sum("total").alias("label_sum")
    )
    merge_totals(
        table, totals, {"target_encoding": F.expr("label_sum / n_labels")}, delivery
    )


def upsert_buildings(
    table: KeyedTable,
    listings: DataFrame,
    station_grid: PointGrid,
    land_grid: PointGrid,
    delivery: str,
) -> None:
    """Upsert station and land price features for the listings' buildings, overwriting all existing features."""
    if delivery in table.deliveries():
        return
    locations = listings.filter("building_id IS NOT NULL").groupBy(
        "building_id", "lon", "lat"
    )
    locations = materialize(locations.agg(F.min("listing_id").alias("listing_id")))
    nearest_stations, nearest_prices = run_concurrently(
        table.spark,
        [
            lambda: compute_building_stations(locations, station_grid),
            lambda: compute_building_land_prices(locations, land_grid),
        ],
    )
    buildings = locations.groupBy("building_id").agg(
        F.min("listing_id").alias("listing_id")
    )
    features = join_land_prices(
        with_access_score(join_station_features(buildings, nearest_stations)),
        nearest_prices,
    )
    table.upsert(
        _add_stored_amounts(table, features.drop("listing_id"), delivery), delivery
    )


def _add_stored_amounts(
    table: KeyedTable, df: DataFrame, delivery: str, additive_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the delivery audit columns to incoming rows, and add the stored values to their ``additive_cols``."""
    incoming = df.withColumns(dict.fromkeys(DELIVERY_COLUMNS, F.lit(delivery)))
    if not table.exists():
        return incoming
    incoming = materialize(incoming)
    stored = table.read(incoming).select(
        *table.keys, F.struct("first_delivery", *additive_cols).alias("_stored")
    )
    merged_cols = {
        name: F.expr(f"{name} + coalesce(_stored.{name}, 0)") for name in additive_cols
    }
    merged_cols["first_delivery"] = F.coalesce(
        "_stored.first_delivery", "first_delivery"
    )
    return (
        join_null_safe(incoming, stored, table.keys, "left")
        .withColumns(merged_cols)
        .drop("_stored")
    )


def with_merge_result(
    stored: DataFrame, delivery: str, changed: str = "updated"
) -> DataFrame:
    """Add each row's ``merge_result`` for the latest delivery: 'inserted', ``changed`` or 'unchanged'."""
    result = (
        F.when(F.col("first_delivery") == delivery, "inserted")
        .when(F.col("last_delivery") == delivery, changed)
        .otherwise("unchanged")
    )
    return stored.withColumn("merge_result", result).drop(*DELIVERY_COLUMNS)
