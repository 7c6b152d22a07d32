"""Pipeline from the source database to the review reports, in four stages that can be rerun independently."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stammwerk.catalog.discovery import publish_schema_report
from stammwerk.errors import SettingsError
from stammwerk.extract import writer
from stammwerk.extract.store import Extract
from stammwerk.operators.frames import create_local_dataframe
from stammwerk.reports.bundle import REPORT_NAMES, publish_reports
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sinks.publication import Release, open_release
from stammwerk.sources.base import Source

log = logging.getLogger(__name__)

STAGES = ("discover", "extract", "constraints", "reports")
DISCOVERY_ITEMS = {
    "databases": "Databases",
    "tables": "Tables",
    "relevant_tables": "RelevantTables",
}


@dataclass(frozen=True)
class HandoverPipeline:
    """Writes `schema_report`, `extract` and `reports` under `output`. Stages share data only through these outputs.

    The database and the selection mode come from `settings`. For `run_id`, see `extract_database`.
    """

    source: Source
    output: str
    settings: Settings = DEFAULTS
    report_format: str = "parquet"
    created_at: datetime | None = None
    run_id: str | None = None

    @property
    def schema_report_path(self) -> str:
        return f"{self.output}/schema_report"

    @property
    def extract_path(self) -> str:
        return f"{self.output}/extract"

    @property
    def reports_path(self) -> str:
        return f"{self.output}/reports"

    def discover(self) -> Release:
        return publish_schema_report(
            self.source.catalog(),
            self.schema_report_path,
            self.settings.discovery,
            self.report_format,
        )

    def extract(self) -> Extract:
        return writer.extract_database(
            self.source,
            self.settings.database,
            self.extract_path,
            self.settings,
            run_id=self.run_id,
        )

    def constraints(self) -> Extract:
        return writer.attach_constraints(self.source, self.extract_path)

    def reports(self) -> Release:
        return publish_reports(
            self.source.spark,
            self.extract_path,
            self.reports_path,
            self.created_at,
            self.report_format,
        )

    def run(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """Run the given stages in pipeline order and return their `summary`."""
        unknown = [stage for stage in stages if stage not in STAGES]
        if unknown or not stages:
            raise SettingsError(
                f"Choose stages among {', '.join(STAGES)}, not {unknown}."
            )
        actions = dict(
            zip(
                STAGES,
                (self.discover, self.extract, self.constraints, self.reports),
                strict=True,
            )
        )
        for stage in sorted(set(stages), key=STAGES.index):
            log.info("Starting stage %s.", stage)
            actions[stage]()
        return self.summary(stages)

    def summary(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """Return metrics read from each stage's output, as rows of `stage`, `item` and `amount`."""
        metrics = [
            (stage, *metric)
            for stage in STAGES
            if stage in stages
            for metric in self._figures(stage).items()
        ]
        return create_local_dataframe(
            self.source.spark, metrics, "stage string, item string, amount bigint"
        )

    def _figures(self, stage: str) -> dict[str, int]:
        if stage == "discover":
            datasets = open_release(
                self.source.spark, self.schema_report_path, "schema report"
            ).datasets
            return {item: datasets[name].rows for item, name in DISCOVERY_ITEMS.items()}
        if stage == "reports":
            datasets = open_release(
                self.source.spark, self.reports_path, "report bundle"
            ).datasets
            return {name: datasets[name].rows for name in REPORT_NAMES}
        extract = Extract.open(self.source.spark, self.extract_path)
        return extract.summary() if stage == "extract" else extract.constraint_summary()
