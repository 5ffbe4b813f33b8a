"""Filter out implausible rents and correct data entry errors using a manually maintained rules table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import attach, split_by_bloom_filter
from rentloom.storage.scratch import is_broadcastable, materialize, with_size_statistics

MAX_RENT = 3_500_000

# SQL expression for the corrected rent per fix kind, in order of application. A null result drops the row.
FIX_EXPRESSIONS = {
    "divide_10": "money_room div 10",
    "minus_100000": "try_subtract(money_room, 100000)",
    "drop": "NULL",
    "times_10": "try_multiply(money_room, 10)",
}

_WILDCARD_RENT = -(2**63)
_FIX_JOIN_KEYS = ("building_id", "raw_money_room")


def correct_rents(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter to plausible rents and apply the correction rules; ``raw_money_room`` keeps the original rent.

    A rule specifies a building, a fix kind and optional ``rent_equals`` and ``rent_above`` conditions. Each
    fix kind is applied at most once per row and operates on the output of the preceding kinds.
    """
    return apply_rent_fixes(listings, compute_rent_fixes(listings, rules))


def compute_rent_fixes(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate the rules once per distinct rent of each building with rules, and materialize the changed rents."""
    triggers = with_size_statistics(_build_rule_triggers(rules))
    rent_counts = listings.groupBy("building_id", "money_room").agg(
        F.count("*").alias("n_rows")
    )
    candidate_rents = _filter_plausible_rents(rent_counts).join(
        triggers, "building_id", "semi"
    )
    changed_df = _apply_rules(candidate_rents, triggers).filter(
        "NOT money_room <=> raw_money_room"
    )
    return materialize(
        changed_df.selectExpr(
            *_FIX_JOIN_KEYS,
            "money_room AS _fixed",
            "money_room IS NULL AS _dropped",
            "n_rows",
        )
    )


def apply_rent_fixes(listings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the output of ``compute_rent_fixes``. If it is too large to broadcast, shuffle only Bloom filter matches."""

    def join_fixes(df: DataFrame) -> DataFrame:
        return attach(df, fixes.drop("n_rows"), _FIX_JOIN_KEYS, key_sizes=fixes)

    if is_broadcastable(fixes):
        joined_df = join_fixes(_filter_plausible_rents(listings))
    else:
        candidate_df, unmatched_df = split_by_bloom_filter(
            _filter_plausible_rents(listings), fixes, _FIX_JOIN_KEYS
        )
        joined_df = join_fixes(candidate_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    corrected_df = joined_df.filter("_dropped IS NOT TRUE").withColumn(
        "money_room", F.coalesce("_fixed", "money_room")
    )
    return corrected_df.drop("_fixed", "_dropped")


def _filter_plausible_rents(listings: DataFrame) -> DataFrame:
    plausible_df = listings.filter(
        f"building_id IS NOT NULL AND money_room < {MAX_RENT}"
    )
    return plausible_df.selectExpr("*", "money_room AS raw_money_room")


def _build_rule_triggers(rules: DataFrame) -> DataFrame:
    """Merge duplicate and overlapping rules into a minimum rent per fix kind, by building and ``rent_equals``."""
    min_rent_sql = f"if(rent_above IS NULL, {_WILDCARD_RENT}L, try_add(rent_above, 1))"
    thresholds_sql = ", ".join(
        f"min(if(fix_kind = '{kind}', {min_rent_sql}, NULL))"
        for kind in FIX_EXPRESSIONS
    )
    return rules.groupBy("building_id", "rent_equals").agg(
        F.expr(f"array({thresholds_sql})").alias("acts_from")
    )


def _apply_rules(rents: DataFrame, triggers: DataFrame) -> DataFrame:
    """Apply the fix kinds in order. Every join matches at most one row, however many rules a building has."""
    general_triggers = triggers.filter("rent_equals IS NULL").selectExpr(
        "building_id", "acts_from AS _general"
    )
    exact_triggers = triggers.filter("rent_equals IS NOT NULL").toDF(
        "building_id", "money_room", "_exact"
    )
    corrected_df = rents.join(general_triggers, "building_id", "left")
    for index, fix_sql in enumerate(FIX_EXPRESSIONS.values()):
        condition = f"money_room >= least(_general[{index}], _exact[{index}])"
        corrected_df = (
            corrected_df.join(exact_triggers, ["building_id", "money_room"], "left")
            .withColumn("money_room", F.expr(f"if({condition}, {fix_sql}, money_room)"))
            .drop("_exact")
        )
    return corrected_df.drop("_general")


def find_typo_candidates(
    rents: DataFrame, factor: float = 5, min_others: int = 2
) -> DataFrame:
    """Return rents at least ``factor`` times, or at most 1/``factor`` of, the mean of the building's other rents.

    The comparison uses integer arithmetic, so a rent exactly on the threshold is included.
    """
    agg_exprs = [
        F.expr("count(*) - 1 AS n_others"),
        F.expr("sum(CAST(money_room AS DECIMAL(19, 0))) AS rent_sum"),
    ]
    building_totals = with_size_statistics(
        rents.groupBy("building_id")
        .agg(*agg_exprs)
        .filter(F.col("n_others") >= min_others)
    )
    key_sizes = building_totals.withColumnRenamed("n_others", "n_rows")
    ratio = Fraction(str(factor))
    scaled_rent = F.expr("CAST(money_room AS DECIMAL(19, 0)) * n_others")
    others_sum = F.expr("rent_sum - money_room")
    is_high = scaled_rent * ratio.denominator >= others_sum * ratio.numerator
    is_low = scaled_rent * ratio.numerator <= others_sum * ratio.denominator
    return (
        attach(
            rents, building_totals, ["building_id"], how="inner", key_sizes=key_sizes
        )
        .filter((others_sum > 0) & (is_high | is_low))
        .select(
            "listing_id",
            "building_id",
            "money_room",
            "n_others",
            (others_sum.cast("double") / F.col("n_others")).alias("others_mean"),
            F.when(is_high, "high").otherwise("low").alias("direction"),
        )
    )
