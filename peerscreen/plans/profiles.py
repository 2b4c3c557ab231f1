"""Run multiple saved screening profiles against the same companies."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from peerscreen.operators.reports import LONG_COLUMNS, long_report_order
from peerscreen.operators.screens import run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    ScreenSpec,
    Strategies,
    UnknownStrategyError,
)
from peerscreen.plans.audit import Run, new_run_id, recorded_run
from peerscreen.runtime import run_concurrently, create_literal_df, materialize
from peerscreen.scaling.joins import materialize_and_measure, n_rows
from peerscreen.sources.csv_reports import write_partitioned_report

# Specs are configuration used to build the query plan, so profiles run in groups of about this many specs.
SPECS_PER_GROUP = 2000

# Ordered mapping of profile_id -> spec_id -> spec.
Profiles = Mapping[int, Mapping[int, ScreenSpec]]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProfileResults:
    """Picks for all accepted profiles, and the unknown strategy name for each rejected profile."""

    picks: DataFrame
    rejected: Mapping[int, str | None]


def iter_profile_groups(
    specs: DataFrame, group_size: int = SPECS_PER_GROUP
) -> Iterator[Profiles]:
    """Yield groups of about ``group_size`` specs without splitting a profile. Always yields at least one group."""
    group: dict[int, dict[int, ScreenSpec]] = {}
    n_specs = 0
    for row in materialize(specs.orderBy("profile_id", "spec_id")).toLocalIterator():
        if n_specs >= group_size and row["profile_id"] not in group:
            yield group
            group, n_specs = {}, 0
        spec = ScreenSpec(row["strategy"], row["top_overall"], row["top_per_industry"])
        group.setdefault(row["profile_id"], {})[row["spec_id"]] = spec
        n_specs += 1
    yield group


def run_saved_profiles(
    metrics: DataFrame,
    specs: DataFrame,
    out_dir: str,
    registry: Strategies = BUILT_IN,
    group_size: int = SPECS_PER_GROUP,
) -> ProfileResults:
    """Apply ``run_profiles`` to a saved specs table of any size, one group of profiles at a time."""
    metrics = materialize_and_measure(metrics)
    results = [
        run_profiles(metrics, group, out_dir, registry)
        for group in iter_profile_groups(specs, group_size)
    ]
    rejected = {
        profile_id: name
        for result in results
        for profile_id, name in result.rejected.items()
    }
    return ProfileResults(
        reduce(DataFrame.unionByName, [result.picks for result in results]), rejected
    )


def run_profiles(
    metrics: DataFrame,
    profiles: Profiles,
    out_dir: str,
    registry: Strategies = BUILT_IN,
) -> ProfileResults:
    """Write a run record for each profile, plus a long report unless it references an unknown strategy.

    All accepted profiles share a single market ranking, and their reports are written in one job.
    """
    spark, metrics = metrics.sparkSession, materialize_and_measure(metrics)

    @contextmanager
    def record_profile_run(profile_id: int) -> Iterator[Run]:
        config = {
            "profile_id": profile_id,
            "screens": [asdict(spec) for spec in profiles[profile_id].values()],
        }
        with recorded_run(spark, out_dir, config) as run:
            run.counts["tickers_loaded"] = n_rows(metrics)
            yield run

    unknown_strategies = {
        profile_id: registry.unknown(specs.values())
        for profile_id, specs in profiles.items()
    }
    accepted_ids = [
        profile_id for profile_id, names in unknown_strategies.items() if not names
    ]
    rejected = {
        profile_id: names[0]
        for profile_id, names in unknown_strategies.items()
        if names
    }
    for profile_id, name in rejected.items():
        _log.warning("Profile %s is rejected: unknown strategy %r", profile_id, name)
        with suppress(UnknownStrategyError), record_profile_run(profile_id):
            raise UnknownStrategyError(name)

    with ExitStack() as stack:
        runs = {
            profile_id: stack.enter_context(record_profile_run(profile_id))
            for profile_id in accepted_ids
        }
        picks = materialize(
            _build_profile_picks(metrics, profiles, accepted_ids, registry)
        )
        path = f"{out_dir}/profiles/{new_run_id()}"
        pick_counts, folders = run_concurrently(
            spark,
            lambda: dict(picks.groupBy("profile_id").count().collect()),
            lambda: write_partitioned_report(
                picks, path, long_report_order(), LONG_COLUMNS, "profile_id", runs
            ),
        )
        for (profile_id, run), folder in zip(runs.items(), folders):
            run.counts["selected_rows"] = pick_counts.get(profile_id, 0)
            run.outputs.append(folder)
    return ProfileResults(
        picks.select("profile_id", "spec_id", "row_ord", *LONG_COLUMNS), rejected
    )


def _build_profile_picks(
    metrics: DataFrame,
    profiles: Profiles,
    accepted_ids: Sequence[int],
    registry: Strategies,
) -> DataFrame:
    spec_keys = [
        (profile_id, spec_id)
        for profile_id in accepted_ids
        for spec_id in profiles[profile_id]
    ]
    lookup_rows = [
        {"spec_no": i, "profile_id": profile, "spec_id": spec}
        for i, (profile, spec) in enumerate(spec_keys)
    ]
    # Safe to broadcast: one row per spec in the group, regardless of data volume.
    spec_lookup = create_literal_df(
        metrics.sparkSession,
        lookup_rows,
        "spec_no int, profile_id bigint, spec_id bigint",
    )
    picks = run_screens(
        metrics, [profiles[profile][spec] for profile, spec in spec_keys], registry
    )
    return picks.join(broadcast(spec_lookup), "spec_no")
