"""Write and read the CSV reports of a screening run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from peerscreen.operators import industries, reports
from peerscreen.operators.screens import run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    ScreenSpec,
    Strategies,
    screen_names,
)
from peerscreen.plans.config import ReportNames
from peerscreen.runtime import run_concurrently, materialize
from peerscreen.scaling.joins import coalesce_if_small, materialize_and_measure
from peerscreen.scaling.ordering import SLICE_COLUMN, number_sliced_rows
from peerscreen.sources.csv_reports import (
    read_report,
    write_report,
    write_partitioned_report,
)
from peerscreen.sources.stored import VersionedFolder


class ReportFolder:
    """Reader and writer for one run's CSV reports. Each ``write_`` method returns its output paths.

    Reports are never overwritten. Each run has its own directory, and ``export_reports`` and
    ``export_screens`` write to a new version of their target directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Sequence[ScreenSpec] = DEFAULT_SCREENS,
        names: ReportNames = ReportNames(),
    ):
        self._spark = spark
        self._screens = screen_names(specs)
        self._paths = ReportNames(
            **{report: f"{folder}/{name}" for report, name in vars(names).items()}
        )

    def write_summary(self, metrics: DataFrame, n_companies: int | None = None) -> str:
        summary = coalesce_if_small(
            industries.summary(metrics, n_companies=n_companies)
        )
        return write_report(
            summary, self._paths.summary, [asc_nulls_last("industry")], summary.columns
        )

    def write_screens(self, picks: DataFrame) -> list[str]:
        """Write one report per strategy and mode."""
        labeled = coalesce_if_small(picks).withColumn("screen", reports.screen_name())
        order = reports.long_report_order()
        return write_partitioned_report(
            labeled,
            self._paths.screens,
            order,
            reports.LONG_COLUMNS,
            "screen",
            self._screens,
        )

    def write_combined(self, picks: DataFrame) -> list[str]:
        """Write the ticker list and the long and wide reports."""
        picks = coalesce_if_small(picks)
        tickers = reports.get_picked_tickers(picks)
        wide = reports.build_wide_report(picks, self._screens)
        return run_concurrently(
            self._spark,
            lambda: write_report(
                tickers, self._paths.tickers, ["ticker"], tickers.columns
            ),
            lambda: write_report(
                picks,
                self._paths.long,
                reports.long_report_order(),
                reports.LONG_COLUMNS,
            ),
            lambda: write_report(wide, self._paths.wide, ["ticker"], wide.columns),
        )

    def write_picks(self, picks: DataFrame) -> list[str]:
        """Write all reports except the summary."""
        picks = materialize_and_measure(picks)
        screen_paths, combined_paths = run_concurrently(
            self._spark,
            lambda: self.write_screens(picks),
            lambda: self.write_combined(picks),
        )
        return screen_paths + combined_paths

    def summary(self) -> DataFrame:
        return read_report(self._spark, self._paths.summary, industries.SUMMARY_SCHEMA)

    def tickers(self) -> DataFrame:
        return read_report(self._spark, self._paths.tickers, "ticker string")

    def long(self) -> DataFrame:
        return read_report(self._spark, self._paths.long, reports.LONG_SCHEMA)

    def wide(self) -> DataFrame:
        return read_report(
            self._spark, self._paths.wide, reports.build_wide_schema(self._screens)
        )

    def screens(self) -> DataFrame:
        """Read all per-screen reports, including the ``screen`` partition column."""
        records = read_report(
            self._spark, self._paths.screens, f"{reports.LONG_SCHEMA}, screen string"
        )
        return records.select("screen", *reports.LONG_COLUMNS)

    def outline(self) -> DataFrame:
        """Return the position, first field and null count of each row in the four main reports."""
        reports_by_name = {
            "summary": self.summary(),
            "tickers": self.tickers(),
            "long": self.long(),
            "wide": self.wide(),
        }
        outline_dfs = [
            report.select(
                lit(name).alias("report"),
                col("_metadata.file_name").alias(SLICE_COLUMN),
                col(report.columns[0]).alias("first_field"),
                expr(
                    " + ".join(f"bigint({column} IS NULL)" for column in report.columns)
                ).alias("n_empty"),
            )
            for name, report in reports_by_name.items()
        ]
        numbered = number_sliced_rows(
            reduce(DataFrame.unionByName, outline_dfs), ["report"], "report_pos"
        )
        return numbered.select("report", "report_pos", "first_field", "n_empty")


def export_reports(
    metrics: DataFrame,
    path: str,
    specs: Sequence[ScreenSpec] = DEFAULT_SCREENS,
    registry: Strategies = BUILT_IN,
) -> ReportFolder:
    """Publish the summary, ticker, long and wide reports together as the new version at ``path``."""
    spark, metrics = metrics.sparkSession, materialize(metrics)

    def write_reports(folder: ReportFolder) -> None:
        run_concurrently(
            spark,
            lambda: folder.write_summary(metrics),
            lambda: folder.write_combined(run_screens(metrics, specs, registry)),
        )

    return _publish(spark, path, specs, write_reports)


def export_screens(
    picks: DataFrame, path: str, specs: Sequence[ScreenSpec] = DEFAULT_SCREENS
) -> ReportFolder:
    """Publish one report per strategy and mode as the new version at ``path``."""
    return _publish(
        picks.sparkSession, path, specs, lambda folder: folder.write_screens(picks)
    )


def _publish(
    spark: SparkSession,
    path: str,
    specs: Sequence[ScreenSpec],
    write_fn: Callable[[ReportFolder], object],
) -> ReportFolder:
    versioned_folder = VersionedFolder(spark, path)
    versioned_folder.publish(
        lambda folder: write_fn(ReportFolder(spark, folder, specs))
    )
    return ReportFolder(spark, versioned_folder.current_folder(), specs)
