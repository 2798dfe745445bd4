"""Tests for query plan properties that determine scalability on large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from starsift.operators import batches, merges
from starsift.operators.joins import lookup, salted_lookup
from starsift.operators.ranking import first_per_key, add_row_index, sort_with_salt
from starsift.queries import dashboard, ingest, insights, labels, leads, quality
from starsift.schemas import REVIEWS
from starsift.sources.layout import by_publication_date
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    final_plan,
    make_df,
    review,
    values,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(large_cluster):
    """Return reviews where half of the rows share a single hot key."""
    defaults = {
        field.name: lit(review()[field.name]).cast(field.dataType) for field in REVIEWS
    }
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    overrides = {
        "domain": key,
        "reviewer_name": key,
        "text": sha2(col("id").cast("string"), 256),
    }
    return large_cluster.range(NUM_ROWS, numPartitions=16).withColumns(
        defaults | overrides
    )


def max_partition_size(df) -> int:
    return max(
        Counter(values(df.select(spark_partition_id().alias("p")), "p")).values()
    )


def test_lookup_uses_skew_join_between_aggregations(skewed):
    counts_df = skewed.groupBy("domain").count()

    def get_aggregation_plan(joined_df):
        return final_plan(
            joined_df.groupBy("domain").agg(F.max("text"), F.max("count"))
        )

    assert "skew=true" not in get_aggregation_plan(skewed.join(counts_df, "domain"))
    assert "skew=true" in get_aggregation_plan(lookup(skewed, counts_df, ["domain"]))


def test_salted_lookup_splits_hot_keys_with_aqe_disabled(large_cluster, skewed):
    large_cluster.conf.set("spark.sql.adaptive.enabled", "false")
    counts_df = skewed.groupBy("domain").count()
    unsalted_df = skewed.join(counts_df, "domain")
    salted_df = salted_lookup(skewed, counts_df, ["domain"])
    assert (
        max_partition_size(unsalted_df) >= NUM_ROWS / 2
        and max_partition_size(salted_df) < NUM_ROWS / 4
    )
    assert sorted(values(salted_df, "id", "count")) == sorted(
        values(unsalted_df, "id", "count")
    )


def test_label_merge_spreads_duplicate_keys_across_partitions(skewed):
    staged_df = merges.deduplicate_labels(
        skewed.withColumn("sentiment", lit("neutral")), ["id"]
    )
    labelled_df = merges.apply_labels(skewed, staged_df).filter("sentiment = 'neutral'")
    assert (
        labelled_df.count() == NUM_ROWS
        and max_partition_size(labelled_df) < NUM_ROWS / 4
    )


@pytest.mark.parametrize("nulls_match, nameless", [(False, 2), (True, 0)])
def test_large_insert_uses_single_anti_join(
    large_cluster, skewed, nulls_match, nameless
):
    existing = review(domain="hot", reviewer_name="hot")
    new = review(reviewer_name="")
    anonymous = review(reviewer_name=None)
    undated = review(date_published=None)
    target_df = skewed.drop("id").unionByName(
        make_df(large_cluster, REVIEWS, [anonymous, undated])
    )
    staged_df = make_df(large_cluster, REVIEWS, [existing, new, anonymous, undated] * 2)

    new_df = merges.find_new_reviews(target_df, staged_df, ["scraped_at"], nulls_match)
    assert re.findall("LeftSemi|LeftAnti", final_plan(new_df)) == ["LeftAnti"]
    assert_same_rows(new_df, [new, undated, undated] + [anonymous] * nameless)


def test_salted_lookup_broadcasts_side_that_is_small_at_runtime(large_cluster, skewed):
    large_cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    hot_keys_df = skewed.groupBy("domain").count().filter("count > 99")
    joined_df = salted_lookup(skewed, hot_keys_df, ["domain"])
    assert "Exchange hashpartitioning" not in final_plan(joined_df)


def test_sorts_and_writes_spread_tied_rows_across_partitions(skewed):
    assert max_partition_size(skewed.orderBy("domain")) >= NUM_ROWS / 2
    assert max_partition_size(sort_with_salt(skewed, ["domain"])) < NUM_ROWS / 4
    assert max_partition_size(by_publication_date("day").gather(skewed)) < NUM_ROWS / 4


def test_row_index_follows_global_sort_order(skewed):
    indexed = sorted(
        values(add_row_index(skewed.select("domain"), ["domain"], "n"), "n", "domain")
    )
    assert indexed == list(enumerate(sorted(values(skewed, "domain"))))


def test_batch_range_partitioning_excludes_text_and_spreads_duplicates(skewed):
    shared_prefix_text = concat(lit("The same long opening. " * 3), col("id") % 3)
    titles = array(lit(None), lit("t" * 32), lit("t" * 32 + "b"), lit("t" * 32 + "a"))
    title = when(col("id") < 400, titles[(col("id") / 2 % 4).cast("int")])
    pending_df = batches.pending_reviews(
        skewed.withColumns({"text": shared_prefix_text, "title": title})
    )

    assert max_partition_size(pending_df) < NUM_ROWS / 4
    sort_keys = [
        (a, b or "", c) for a, b, c in values(pending_df, "domain", "title", "text")
    ]
    assert len(sort_keys) == NUM_ROWS and sort_keys == sorted(sort_keys)
    range_exchanges = re.findall("rangepartitioning.*", final_plan(pending_df))
    assert range_exchanges and not re.search("text#|title#", str(range_exchanges))


def test_ties_are_counted_without_shuffling_text(large_cluster, skewed):
    prefix_bytes = NUM_ROWS * 32
    assert (
        measure_shuffle_bytes(large_cluster, lambda: batches.pending_reviews(skewed))
        < prefix_bytes / 2
    )


def test_join_keys_of_different_types_match(skewed):
    df = skewed.select((col("id") % 5).cast("int").alias("key"))
    lookup_df = skewed.sparkSession.range(5).toDF("key")
    assert [
        join(df, lookup_df, ["key"]).count() for join in (lookup, salted_lookup)
    ] == [NUM_ROWS] * 2


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, skewed):
    recent_df = dashboard.recent_pain_points(spark, awkward_dir)
    for df in recent_df, first_per_key(skewed, ["domain"], ["id"]):
        assert re.search(r"WindowGroupLimit .*Partial", final_plan(df))


@pytest.mark.parametrize(
    "query, expensive",
    [
        (ingest.review_normalize, "parseJson"),
        (ingest.page_payload_extract, "parseJson"),
        (labels.response_parse_align, "parseJson"),
        (leads.leads_csv_load, "regexp_extract_all(csv_text"),
        (insights.complaint_terms, "regexp_extract_all("),
    ],
)
def test_text_is_parsed_once(spark, awkward_dir, query, expensive):
    assert final_plan(query(spark, awkward_dir)).count(expensive) == 1


@pytest.mark.parametrize("query", [ingest.review_normalize, leads.leads_csv_check])
def test_parsing_avoids_shuffles_and_python_udfs(spark, awkward_dir, sample_dir, query):
    for data_dir in awkward_dir, sample_dir.replace("sf0.01", "sf0.1"):
        assert not re.search(
            "Exchange|Python|Pandas|Arrow", final_plan(query(spark, data_dir))
        )


@pytest.mark.parametrize(
    "query",
    [dashboard.merchant_overview, quality.monthly_trend, insights.review_bursts],
)
def test_reports_prune_text_column(spark, awkward_dir, query):
    assert "text#" not in final_plan(query(spark, awkward_dir))


def test_merchant_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = final_plan(dashboard.category_breakdown(spark, awkward_dir, "big.example"))
    assert "EqualTo(domain,big.example)" in plan
