"""The root folder for all persistent job state::

leads/  reviews/        the two main tables
reports/<name>/         published reports and quarantine tables
editions/<name>/        manifests that pin a consistent set of report versions
runs/<job>/<run id>/    state for resuming an interrupted run
streams/<name>/         streaming checkpoints
models/<name>/          trained models
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.session import apply_defaults, run_concurrently
from starsift.sources import files
from starsift.sources.layout import UNPARTITIONED, Layout
from starsift.sources.scratch import new_scratch_path
from starsift.sources.table import Table

_log = logging.getLogger(__name__)


class Warehouse:
    """Tables and reports under a single root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Open a table at its latest version. It need not exist yet."""
        return Table(self.spark, self.path(name))

    def leads(self) -> Table:
        """Open the lead table."""
        return self.table("leads")

    def reviews(self) -> Table:
        """Open the review table."""
        return self.table("reviews")

    def report(self, name: str) -> Table:
        """Open a report table."""
        return self.table(f"reports/{name}")

    def run(self, job: str, run_id: str) -> Run:
        """Return the persisted state of a job run. Reuse ``run_id`` to resume the run."""
        return Run(self, f"{job}/{run_id}")

    def publish(
        self,
        reports: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout] | None = None,
    ) -> dict[str, Table]:
        """Overwrite multiple reports concurrently."""

        def write_report(name: str) -> Table:
            layout = (layouts or {}).get(name, UNPARTITIONED)
            return self.report(name).overwrite(reports[name], layout)

        tables = run_concurrently(
            self.spark, *[partial(write_report, name) for name in reports]
        )
        return dict(zip(reports, tables))

    def release(self, edition: str, reports: Mapping[str, Table]) -> None:
        """Write an edition manifest that pins these report versions as a consistent snapshot."""
        folder = self.path(f"editions/{edition}")
        release_number = len(files.list_names(self.spark, folder)) + 1
        manifest = json.dumps({name: table.number for name, table in reports.items()})
        files.create_text(self.spark, f"{folder}/{release_number:010d}.json", manifest)

    def edition(self, edition: str) -> dict[str, Table]:
        """Open the reports at their last released versions, even if some were overwritten since."""
        folder = self.path(f"editions/{edition}")
        manifests = files.list_names(self.spark, folder)
        if not manifests:
            raise FileNotFoundError(f"No {edition} has been published in {self.root}")
        versions = json.loads(files.read_text(self.spark, f"{folder}/{manifests[-1]}"))
        return {
            name: Table(self.spark, self.path(f"reports/{name}"), version_number)
            for name, version_number in versions.items()
        }


class Run:
    """Persisted state of a job run: settings, intermediate tables and completed stages."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self._spark = warehouse.spark
        self._folder = warehouse.path(f"runs/{name}")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under this run's folder."""
        return f"{self._folder}/{name}"

    def table(self, name: str) -> Table:
        """Open a table scoped to this run."""
        return Table(self._spark, self.path(name))

    def keep(
        self,
        name: str,
        compute_fn: Callable[[], DataFrame],
        layout: Layout = UNPARTITIONED,
    ) -> DataFrame:
        """Compute and checkpoint a DataFrame on the first attempt. Retries read the checkpoint."""
        table = self.table(name)
        return (table if table.exists else table.overwrite(compute_fn(), layout)).read()

    def setting(self, name: str, value: int) -> int:
        """Persist a setting on the first attempt and return that same value on every retry."""
        path = self.path(f"settings/{name}")
        if not files.exists(self._spark, path):
            files.create_text(self._spark, path, str(value))
        return int(files.read_text(self._spark, path))

    def once(self, stage: str, stage_fn: Callable[[], object]) -> None:
        """Run a stage unless a previous attempt has completed it."""
        marker_path = self.path(f"finished/{stage}")
        if files.exists(self._spark, marker_path):
            _log.info("%s: %s was finished by an earlier attempt", self.name, stage)
            return
        _log.info("%s: %s", self.name, stage)
        stage_fn()
        files.create_text(self._spark, marker_path, "")
