"""Tests for merges into a partitioned review table, including idempotency."""

import pyarrow.parquet as pq
import pytest

from starsift.plans import merging, reporting
from starsift.plans.setup import adopt_reviews, set_up_reviews
from starsift.queries import tables_sql
from starsift.queries.common import AS_OF
from starsift.schemas import REVIEWS, STAGED_LABELS, STAGED_REVIEWS, STAGING_LINES
from starsift.sources.inputs import read_input
from starsift.sources.layout import PARTITION, by_publication_date
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    review,
    values,
    write_inputs,
)


@pytest.fixture
def loaded(warehouse, awkward_dir):
    set_up_reviews(warehouse, awkward_dir, "month")
    return warehouse


@pytest.fixture
def staged(spark, awkward_dir):
    return read_input(spark, awkward_dir, "staged_reviews")


def test_repeated_insert_adds_only_rows_with_null_reviewer(loaded, awkward_dir, staged):
    table = loaded.reviews()
    merging.insert_new_reviews(table, staged, ["stage_id"])
    assert_matches_sql(table.read(), awkward_dir, tables_sql.MERGE_NEW_REVIEWS)
    row_count = table.read().count()

    merging.insert_new_reviews(table, staged, ["stage_id"], nulls_match=True)
    assert table.read().count() == row_count
    merging.insert_new_reviews(table, staged, ["stage_id"])
    assert (
        table.read().count()
        == row_count + staged.filter("reviewer_name IS NULL").count()
    )


def test_label_merge_is_idempotent(spark, loaded, awkward_dir):
    for _ in range(2):
        merging.merge_staged_labels(
            loaded, read_input(spark, awkward_dir, "staged_labels")
        )
        assert_matches_sql(
            loaded.reviews().read(), awkward_dir, tables_sql.MERGE_ENRICHMENT
        )


def test_label_merge_rewrites_only_directory_with_matching_review(spark, warehouse):
    old_row = review()
    new_row = review(reviewer_name="Bo", category="billing")
    table = warehouse.reviews().create(REVIEWS, by_publication_date("day"))
    table.append(make_df(spark, REVIEWS, [old_row]))
    old_files = set(table.read().inputFiles())
    table.append(make_df(spark, REVIEWS, [new_row]))

    labelled_row = new_row | {"sentiment": "neutral", "category": None}
    merging.merge_staged_labels(
        warehouse, make_df(spark, STAGED_LABELS, [labelled_row])
    )
    assert_same_rows(warehouse.reviews().read(), [old_row, labelled_row])
    assert old_files < set(warehouse.reviews().read().inputFiles())


@pytest.mark.parametrize("start", [adopt_reviews, set_up_reviews])
def test_second_merge_does_not_rewrite_already_labelled_reviews(
    spark, warehouse, tmp_path, start
):
    labelled = [review(reviewer_name=str(i), sentiment="positive") for i in range(100)]
    ann, bo = review(), review(reviewer_name="Bo")
    null_keys = [
        review(reviewer_name=None),
        review(domain=None),
        review(date_published=None),
    ]
    start(
        warehouse,
        write_inputs(tmp_path / "input", reviews=[*labelled, ann, bo, bo, *null_keys]),
    )

    def merge_label(row: dict) -> set[str]:
        row["sentiment"] = "neutral"
        merging.merge_staged_labels(warehouse, make_df(spark, STAGED_LABELS, [row]))
        return set(warehouse.reviews().read().inputFiles())

    unchanged_df = spark.read.schema(REVIEWS).parquet(
        *merge_label(ann) & merge_label(bo)
    )
    assert_same_rows(unchanged_df.filter("sentiment = 'positive'"), labelled)

    table = warehouse.reviews()
    merging.insert_new_reviews(
        table, make_df(spark, STAGED_REVIEWS, [ann, bo]), ["stage_id"]
    )
    assert_same_rows(table.read(), [*labelled, ann, bo, bo, *null_keys])
    assert set(values(table.read_with_partition(), PARTITION)) == {
        "2023-07-01",
        "undated",
    }


@pytest.mark.parametrize("job", ["labels", "repeats"])
def test_adopted_files_without_matching_rows_are_reused(
    spark, warehouse, tmp_path, job
):
    reviews_dir = tmp_path / "my input" / "reviews.parquet"
    reviews_dir.mkdir(parents=True)
    ann, bo, cy = (review(reviewer_name=name) for name in ("Ann", "Bo", "Cy"))
    for name, rows in {"a": [ann], "b 100%": [bo, bo], "c": [cy]}.items():
        pq.write_table(
            make_df(spark, REVIEWS, rows).toArrow(), reviews_dir / f"{name}.parquet"
        )
    adopt_reviews(warehouse, str(reviews_dir.parent))
    adopted_files = set(warehouse.reviews().read().inputFiles())

    if job == "labels":
        changed_rows = [bo | {"sentiment": "neutral"}] * 2
        merging.merge_staged_labels(
            warehouse, make_df(spark, STAGED_LABELS, changed_rows)
        )
    else:
        changed_rows = [bo]
        merging.remove_duplicate_reviews(warehouse)
    result_df = warehouse.reviews().read()
    assert_same_rows(result_df, [ann, cy, *changed_rows])
    assert len(adopted_files & set(result_df.inputFiles())) == 2
    assert all(
        "part=2023-07-01" in path
        for path in set(result_df.inputFiles()) - adopted_files
    )


def test_null_reviewer_is_labelled_only_with_null_safe_matching(spark, warehouse):
    anonymous = review(reviewer_name=None)
    warehouse.reviews().create(REVIEWS).append(make_df(spark, REVIEWS, [anonymous]))
    labels_df = make_df(spark, STAGED_LABELS, [anonymous | {"sentiment": "neutral"}])
    for nulls_match, expected in (False, None), (True, "neutral"):
        merging.merge_staged_labels(warehouse, labels_df, nulls_match)
        assert values(warehouse.reviews().read(), "sentiment") == [expected]


def test_upsert_is_idempotent(loaded, awkward_dir, staged):
    first_df = merging.upsert_reviews(loaded, staged)
    assert_matches_sql(first_df, awkward_dir, tables_sql.REVIEW_UPSERT)
    second_df = merging.upsert_reviews(loaded, staged)
    assert set(values(second_df, "action")) == {"kept"}
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))


def test_deduplication_is_idempotent(loaded, awkward_dir):
    for _ in range(2):
        merging.remove_duplicate_reviews(loaded)
        assert_matches_sql(
            loaded.reviews().read(), awkward_dir, tables_sql.REVIEWS_DEDUPLICATE
        )


def test_load_overwrites_staging_unless_input_is_empty(spark, warehouse, awkward_dir):
    lines_df = read_input(spark, awkward_dir, "staging_lines")
    for input_df in lines_df, lines_df, make_df(spark, STAGING_LINES, []):
        table = merging.load_staging(warehouse, input_df)
        assert_matches_sql(table.read(), awkward_dir, tables_sql.STAGED_LOAD)

    rejected_df = warehouse.report("refused_lines").read()
    accepted_loads = set(values(table.read(), "load_id"))
    assert (
        set(values(rejected_df, "load_id"))
        == set(values(lines_df, "load_id")) - accepted_loads
    )
    assert {error.split()[0] for error in values(rejected_df, "fault")} >= {
        "not",
        "invalid",
        "missing",
    }


def test_stale_staging_rows_are_not_merged_again(spark, loaded, awkward_dir):
    for lines_df in read_input(spark, awkward_dir, "staging_lines"), make_df(
        spark, STAGING_LINES, []
    ):
        merging.load_staging(loaded, lines_df)
        merging.merge_staging(loaded)
        assert_matches_sql(
            loaded.reviews().read(), awkward_dir, tables_sql.STAGED_LOAD_MERGE
        )


def test_trend_update_is_idempotent_and_writes_only_affected_merchant_months(
    spark, warehouse
):
    june = review(date_published=at("2023-06-30"))
    july = review(star_rating=1)
    unaffected = [review(domain=f"{i}.example") for i in range(20)]
    warehouse.reviews().create(REVIEWS).append(
        make_df(spark, REVIEWS, [june, july, *unaffected])
    )
    reporting.publish_monthly_totals(warehouse, AS_OF)
    old_files = set(warehouse.report("monthly_totals").read().inputFiles())

    staged_df = make_df(
        spark, STAGED_REVIEWS, [july, review(reviewer_name=None, star_rating=4)]
    )
    for update_id, total, mean in (
        ("monday", 2, 2.5),
        ("monday", 2, 2.5),
        ("tuesday", 3, 3.0),
    ):
        trend_df = reporting.merge_and_update_trend(
            warehouse, staged_df, AS_OF, update_id
        )
        shop_df = trend_df.filter("domain = 'shop.example'")
        actual = sorted(
            values(shop_df, "month", "total_reviews", "avg_rating", "added_reviews")
        )
        assert actual == [("2023-06", 1, 3.0, 0), ("2023-07", total, mean, 1)]
    assert warehouse.reviews().read().count() == 24 and trend_df.count() == 22
    assert spark.read.parquet(*set(trend_df.inputFiles()) - old_files).count() == 2
