"""Defaults and setup helpers shared by the built-in queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.offline_models import StarRatingModel
from starsift.plans.labelling import ModelConfig
from starsift.plans.setup import adopt_leads, adopt_reviews
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse

# Default reference time for queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)
# Models are trained on reviews scraped before this cutoff and evaluated on the rest.
HOLDOUT_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
# The stub model is free and instant, so it needs no rate limiting or response caching.
OFFLINE_MODEL = ModelConfig(StarRatingModel(), keep_receipts=False)


def create_warehouse_from_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse over the ``leads`` and/or ``reviews`` inputs without copying them."""
    warehouse = Warehouse.scratch(spark)
    initializers = {"leads": adopt_leads, "reviews": adopt_reviews}
    for name in table_names:
        initializers[name](warehouse, data_dir)
    return warehouse


def read_leads_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``leads`` and ``reviews`` input tables."""
    return read_input(spark, data_dir, "leads"), read_input(spark, data_dir, "reviews")
