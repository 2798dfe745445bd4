"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import INPUT_TABLES, REVIEWS

Rows = list[dict]


def at(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def review(**overrides) -> dict:
    """Build a valid, unlabelled review with optional field overrides."""
    return {
        **dict.fromkeys(REVIEWS.names),
        "domain": "shop.example",
        "text": "Fine",
        "star_rating": 3,
        "date_published": at("2023-07-01"),
        "reviewer_name": "Ann",
        "company_replied": False,
        "has_text": True,
        "scraped_at": at("2023-08-01"),
        **overrides,
    }


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as a list, or several as a list of tuples, preserving row order."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_inputs(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> Rows:
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parquet_files(path: str) -> set[Path]:
    """Return the Parquet files under a local table or warehouse path."""
    return set(Path(path.removeprefix("file:")).rglob("*.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the input tables in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        if not all(
            _is_close(value, expected_row[name]) for name, value in actual_row.items()
        ):
            raise AssertionError(f"Found {actual_row}\nwanted {expected_row}")
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _column_types(actual) == _column_types(
        expected
    ), f"Found {_column_types(actual)}, wanted {_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plans = df._jdf.queryExecution().executedPlan().toString()
    return plans.rsplit("== Initial Plan ==", 1)[0]


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz")[0]) for field in table.schema]


def _sort_rows(rows: DataFrame | Rows) -> Rows:
    def get_sort_key(value):
        if isinstance(value, datetime):
            return True, value.timestamp()
        return value is not None, round(value, 8) if isinstance(value, float) else value

    collected_rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        collected_rows,
        key=lambda row: [get_sort_key(row[name]) for name in sorted(row)],
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        return actual.astimezone(timezone.utc) == expected.astimezone(timezone.utc)
    return actual == expected
