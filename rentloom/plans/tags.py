"""Jobs that encode the packed tag columns as multi-hot features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.tags import (
    PACKED_COLUMNS,
    collect_tags,
    expand_tags,
    summarize_tags,
    count_listings_per_tag,
    build_tag_dictionary,
)
from rentloom.operators.wide import repartition_small_scan
from rentloom.plans.inputs import read_train
from rentloom.sources.tables import read_listings, read_table
from rentloom.storage.outputs import Outputs


def tag_multi_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode the training listings' tags as one 0/1 column per tag and write them to ``tags/all``.

    Returns the same flags in a schema independent of the tag master: one digit per tag, in ascending ID order.
    """
    tags = collect_tags(build_tag_dictionary(read_table(spark, data_dir, "tag_master")))
    listings = repartition_small_scan(read_train(spark, data_dir)).select(
        "listing_id", *PACKED_COLUMNS
    )
    encoded_df = Outputs.of(spark, data_dir, output_dir).write(
        "tags/all", expand_tags(listings, tags)
    )
    return summarize_tags(encoded_df, tags)


def drop_zero_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the listings per tag and drop the tags that never occur in the training data.

    ``tags/train`` and ``tags/test`` are written with the same 0/1 columns, one per retained tag.
    """
    outputs = Outputs.of(spark, data_dir, output_dir)
    tag_dictionary = build_tag_dictionary(read_table(spark, data_dir, "tag_master"))
    tags = collect_tags(tag_dictionary)
    listings_by_source = {
        source: repartition_small_scan(df).select("listing_id", *PACKED_COLUMNS)
        for source, df in read_listings(spark, data_dir).items()
    }
    usage_df = tag_dictionary.select("tag_id", "tag_name_id")
    for source, df in listings_by_source.items():
        usage_df = usage_df.join(
            count_listings_per_tag(df, tags, f"n_{source}"), "tag_id", "left"
        )
    usage_df = outputs.write(
        "tags/usage", usage_df.fillna(0).withColumn("kept", F.col("n_train") > 0)
    )
    used_tag_ids = {
        row.tag_id for row in usage_df.filter("kept").select("tag_id").collect()
    }
    used_tags = [tag for tag in tags if tag.tag_id in used_tag_ids]
    outputs.write_all(
        "tags",
        **{
            source: expand_tags(df, used_tags)
            for source, df in listings_by_source.items()
        },
    )
    return usage_df
