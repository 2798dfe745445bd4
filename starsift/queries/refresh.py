"""Query that runs the end-to-end weekly refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.labelling import ModelConfig
from starsift.plans.weekly import refresh
from starsift.queries.common import AS_OF, OFFLINE_MODEL
from starsift.sources.scratch import new_scratch_path


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    access: ModelConfig = OFFLINE_MODEL,
) -> DataFrame:
    """Load leads, ingest pages, repair, label and publish; return the merchant overview."""
    return refresh(spark, data_dir, new_scratch_path(spark, "warehouse"), as_of, access)
