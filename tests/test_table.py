"""Tests for table storage: atomic commits, idempotent writes, partition pruning and layout."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from starsift.operators.staging import enforce_not_null
from starsift.plans import setup
from starsift.schemas import LABELS, REVIEWS, UNLABELLED_REVIEWS
from starsift.sources.layout import PARTITION, Layout, by_publication_date
from starsift.sources.table import ConcurrentModificationError, TransactionId
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    parquet_files,
    read_rows,
    review,
    values,
)

JULY = review()
AUGUST = review(date_published=at("2023-08-31T23:59:59"))
UNDATED_REVIEW = review(date_published=None)


@pytest.fixture
def table(spark, warehouse):
    reviews_table = warehouse.reviews().create(REVIEWS, by_publication_date("month"))
    reviews_table.append(make_df(spark, REVIEWS, [JULY, AUGUST, UNDATED_REVIEW]))
    return reviews_table


def test_reads_use_snapshot_isolation(spark, warehouse, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, REVIEWS, [JULY]))
    assert_same_rows(snapshot_df, [JULY, AUGUST, UNDATED_REVIEW])
    assert_same_rows(warehouse.reviews().read(), [JULY])


def test_failed_write_is_not_committed(spark, warehouse, table):
    invalid_df = enforce_not_null(
        make_df(spark, REVIEWS, [JULY, UNDATED_REVIEW]).repartition(2),
        ["date_published"],
    )
    with pytest.raises(PySparkException, match="date_published is required"):
        table.append(invalid_df)
    assert warehouse.reviews().read().count() == 3


def test_append_is_idempotent_per_transaction_id(spark, warehouse, table):
    for txn_id in (
        TransactionId("a", 0),
        TransactionId("a", 0),
        TransactionId("b", 0),
        TransactionId("a", 1),
        TransactionId("a", 0),
    ):
        warehouse.reviews().append(make_df(spark, REVIEWS, [JULY]), txn_id)
    assert warehouse.reviews().read().count() == 3 + 3


def test_stale_writer_is_rejected_until_refreshed(spark, warehouse, table):
    df = make_df(spark, REVIEWS, [JULY])
    warehouse.reviews().append(df)
    with pytest.raises(ConcurrentModificationError):
        table.append(df)
    table.refresh()
    table.append(df)
    assert table.read().count() == 5
    assert len(table.unused_paths()) == 1


def test_scoped_replace_does_not_rewrite_other_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    updated_df = make_df(spark, REVIEWS, [JULY | {"title": "New"}])
    table.replace(updated_df, table.scope_of(updated_df))
    assert_same_rows(table.read(), [JULY | {"title": "New"}, AUGUST, UNDATED_REVIEW])
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_partitions_are_utc_periods(table):
    partitions = values(table.read_with_partition().orderBy(PARTITION), PARTITION)
    assert partitions == ["2023-07-01", "2023-08-01", "undated"]


def test_append_rejects_column_type_mismatch(spark, table):
    with pytest.raises(TypeError, match="star_rating must be bigint"):
        table.append(
            make_df(spark, REVIEWS, [JULY]).withColumn("star_rating", lit("five"))
        )


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.leads().read()


def test_external_files_are_read_but_never_modified(spark, warehouse, awkward_dir):
    original = read_rows(awkward_dir, "reviews")
    setup.adopt_reviews(warehouse, awkward_dir, "year")
    assert not parquet_files(warehouse.root)

    table = warehouse.reviews()
    table.append(make_df(spark, REVIEWS, [JULY]))
    null_domain_scope = table.scope_holding(lambda df: df.filter("domain IS NULL"))
    table.update(lambda df: df.filter("domain IS NOT NULL"), null_domain_scope)
    assert_same_rows(
        table.read(), [row for row in original if row["domain"] is not None] + [JULY]
    )
    assert read_rows(awkward_dir, "reviews") == original


def test_scope_of_does_not_evaluate_input_for_external_files(
    spark, warehouse, tmp_path
):
    rows = [JULY, JULY, AUGUST, UNDATED_REVIEW]
    make_df(spark, REVIEWS, rows).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/input"
    )
    table = warehouse.reviews().create(
        REVIEWS, by_publication_date(), adopt=f"{tmp_path}/input"
    )
    invalid_df = enforce_not_null(
        make_df(spark, REVIEWS, [UNDATED_REVIEW]), ["date_published"]
    )
    assert_same_rows(table.read(table.scope_of(invalid_df)), rows)


def test_label_columns_are_added_without_a_rewrite(spark, warehouse):
    unlabelled_table = warehouse.reviews().create(
        UNLABELLED_REVIEWS, by_publication_date("day")
    )
    unlabelled_table.append(make_df(spark, UNLABELLED_REVIEWS, [JULY]))
    files_before = parquet_files(warehouse.root)
    setup.add_label_columns(warehouse)
    setup.add_label_columns(warehouse)
    assert parquet_files(warehouse.root) == files_before

    labelled_review = JULY | dict.fromkeys(LABELS.names, "x")
    warehouse.reviews().append(make_df(spark, REVIEWS, [labelled_review]))
    assert warehouse.reviews().schema == REVIEWS
    assert_same_rows(warehouse.reviews().read(), [JULY, labelled_review])


def test_setup_clusters_files_and_is_idempotent(warehouse, awkward_dir):
    setup.set_up(warehouse, awkward_dir, "day")
    files_before = parquet_files(warehouse.root)
    setup.set_up(warehouse, awkward_dir, "day")
    assert parquet_files(warehouse.root) == files_before
    assert_same_rows(warehouse.reviews().read(), read_rows(awkward_dir, "reviews"))
    assert_same_rows(warehouse.leads().read(), read_rows(awkward_dir, "leads"))

    for path in parquet_files(warehouse.reviews().path):
        arrow_table = pq.ParquetFile(path).read(["domain", "star_rating"])
        sort_keys = [(name, "ascending") for name in arrow_table.column_names]
        assert arrow_table == arrow_table.sort_by(sort_keys, null_placement="at_start")


def test_compaction_merges_files_and_preserves_transaction_ids(spark, warehouse, table):
    table.append(make_df(spark, REVIEWS, [JULY]), TransactionId("a"))
    setup.compact_reviews(warehouse, "year")
    compacted_table = warehouse.reviews()
    assert len(compacted_table.read().inputFiles()) == 2
    assert compacted_table.has_applied(TransactionId("a"))
    assert_same_rows(compacted_table.read(), [JULY, JULY, AUGUST, UNDATED_REVIEW])


def test_keyed_table_keeps_latest_rows_and_compacts_small_writes(spark, warehouse):
    table = warehouse.table("latest").create(
        REVIEWS, Layout("domain", buckets=2, key=("domain",))
    )
    expected_by_domain = {}
    for i in range(15):
        row = review(domain=f"{i * i % 7}", star_rating=i)
        expected_by_domain[row["domain"]] = [row] * (1 + i % 2)
        table.append(make_df(spark, REVIEWS, expected_by_domain[row["domain"]]))
        table.merge_small_writes(fan_in=2)
    assert_same_rows(
        warehouse.table("latest").read(), sum(expected_by_domain.values(), [])
    )
    assert len(table.read().inputFiles()) <= 6


def test_invalid_layouts_are_rejected():
    with pytest.raises(ValueError):
        Layout("date_published", grain="week")
    with pytest.raises(ValueError):
        Layout("date_published", grain="day", key=("domain",))
