"""Batch pipeline entry point: run bronze, silver, gold, or all three."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from showledger.operators.cleaning import BY_METHOD, STANDARD, Layout
from showledger.plans.bronze import build_bronze, read_bronze
from showledger.plans.gold import build_gold
from showledger.plans.silver import build_silver, refresh_silver
from showledger.sources.landing import CsvFiles
from showledger.sources.warehouse import Warehouse

STAGES = ("bronze", "silver", "gold")


class StageError(RuntimeError):
    """Raised when a stage fails. Earlier stages' output is preserved and later stages do not run."""

    def __init__(self, stage: str):
        super().__init__(f"The {stage} stage failed")
        self.stage = stage


def resolve_stages(command: str) -> tuple[str, ...]:
    """Return the stages to run for a case-insensitive command."""
    name = command.lower()
    if name == "all":
        return STAGES
    if name not in STAGES:
        raise ValueError(
            f"Unknown stage {command!r}; choose from {', '.join(STAGES)} or all"
        )
    return (name,)


def run_stages(
    warehouse: Warehouse,
    command: str,
    files: CsvFiles | None = None,
    layout: Layout | None = None,
    refresh: bool = False,
    wide_totals: bool = False,
    on_report: Callable[[str, DataFrame], None] = lambda title, df: None,
) -> dict[str, DataFrame]:
    """Run one stage, or all stages in order, and return their reports keyed by title.

    Stages share state only through stored tables, so an interrupted run can be resumed from any
    process by running the remaining stages. Only bronze requires ``files``. With ``refresh``, the
    silver stage uses ``refresh_silver`` instead of ``build_silver``. Each report is also passed to
    ``on_report`` as soon as its stage finishes, so it is not lost if a later stage fails.
    """
    stages = resolve_stages(command)
    if "bronze" in stages and files is None:
        raise ValueError("The bronze stage needs delivered files")

    def run_bronze() -> dict[str, DataFrame]:
        bronze_run = build_bronze(warehouse, files)
        failures_df = bronze_run.failures.drop(
            "file_name", "status", "load_timestamp", "stamp"
        )
        return {"bronze": bronze_run.outcomes, "failures": failures_df}

    def run_silver() -> dict[str, DataFrame]:
        write_silver, default_layout = (
            (refresh_silver, BY_METHOD) if refresh else (build_silver, STANDARD)
        )
        silver_run = write_silver(
            warehouse, read_bronze(warehouse), layout or default_layout
        )
        return {"silver": silver_run.summary()}

    def run_gold() -> dict[str, DataFrame]:
        return {"gold": build_gold(warehouse, wide_totals)}

    jobs = {"bronze": run_bronze, "silver": run_silver, "gold": run_gold}
    reports = {}
    for stage in stages:
        try:
            stage_reports = jobs[stage]()
        except Exception as error:
            raise StageError(stage) from error
        for title, df in stage_reports.items():
            on_report(title, df)
        reports |= stage_reports
    return reports
