"""Command-line interface. Run ``python -m peerscreen <command>``, or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import editions
from peerscreen.operators.metrics import join_company_metrics
from peerscreen.operators.snapshot import extract_stored_metrics
from peerscreen.plans import snapshot_upkeep
from peerscreen.plans.backfill import BackfillStore
from peerscreen.plans.config import LISTING_FORMATS, RunConfig
from peerscreen.plans.listing_loads import (
    ListingArchive,
    ListingHistory,
    read_companies,
)
from peerscreen.plans.profiles import run_saved_profiles
from peerscreen.plans.screening import run_screening
from peerscreen.queries.catalog import QUERIES
from peerscreen.runtime import build_session
from peerscreen.sources.inputs import read_input
from peerscreen.sources.snapshots import SnapshotStore, read_snapshot
from peerscreen.streaming.job import stream_input, stream_listing_files
from peerscreen.streaming.listings import ListingMaster
from peerscreen.streaming.market import (
    IndustryDaily,
    LatestMetrics,
    LiveScreen,
    PeAlerts,
)
from peerscreen.streaming.payloads import (
    PayloadIngest,
    ProviderHealthMonitor,
    SnapshotFill,
)

STREAM_JOBS = {
    "payload-ingest": PayloadIngest,
    "snapshot-fill": SnapshotFill,
    "provider-health": ProviderHealthMonitor,
    "latest-metrics": LatestMetrics,
    "industry-daily": IndustryDaily,
    "live-screen": LiveScreen,
    "pe-alerts": PeAlerts,
    "listing-master": ListingMaster,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (ValueError, AnalysisException) as exc:
        parser.exit(2, f"peerscreen: {exc}\n")


def _run_screens(args: Namespace) -> None:
    """Screen the market and write all reports to a new run folder."""
    settings = (
        json.loads(Path(args.config).read_text(encoding="utf-8")) if args.config else {}
    )
    overrides = {name: value for name, value in vars(args).items() if value is not None}
    config = RunConfig.from_settings(
        settings
        | {name: overrides[name] for name in overrides.keys() - {"command", "config"}}
    )
    run = run_screening(build_session(), config, on_stage=print).run
    print(
        f"{run.counts['selected_rows']} picks from {run.counts['tickers_loaded']} companies in {run.folder}"
    )


def _run_profiles(args: Namespace) -> None:
    """Run every saved configuration on the stored payloads."""
    spark = build_session()
    metrics = join_company_metrics(
        _companies(spark, args),
        extract_stored_metrics(read_snapshot(spark, args.snapshot)),
    )
    specs = read_input(spark, "screen_specs", args.specs)
    rejected = run_saved_profiles(metrics, specs, args.out).rejected
    executed_count = specs.select("profile_id").distinct().count() - len(rejected)
    print(
        f"{executed_count} profiles ran and {len(rejected)} were rejected; see {args.out}/runs"
    )


def _load_listings(args: Namespace) -> None:
    """Load listing files into the archive, and merge new and corrected editions into the company history."""
    spark = build_session()
    archive = ListingArchive(spark, args.archive)
    loaded_dates = archive.load(args.listing, args.listing_format)
    history = ListingHistory(spark, f"{args.archive}/history")
    merged_dates = history.merge(
        editions.build_roster(archive.companies.read()),
        loaded=archive.companies.editions(),
    )
    print("Loaded editions:", *loaded_dates)
    print("New or changed in the history:", *merged_dates)


def _write_snapshot(args: Namespace) -> None:
    """Write a new version of the snapshot. Compacting also converts a seed with nested payloads."""
    spark = build_session()
    store = SnapshotStore(spark, args.store, args.seed)
    if args.action == "compact":
        snapshot_upkeep.compact_snapshot(store)
    else:
        job = (
            snapshot_upkeep.refresh_snapshot
            if args.action == "refresh"
            else snapshot_upkeep.upsert_snapshot
        )
        job(
            store,
            _companies(spark, args),
            read_input(spark, "payload_feed", _get_required_option(args, "feed")),
        )
    print(f"{store.read().count()} tickers in {args.store}")


def _flatten_payloads(args: Namespace) -> None:
    """Unpack the stored payloads into a table of paths and typed values."""
    flattened_df = snapshot_upkeep.flatten_snapshot(
        read_snapshot(build_session(), args.snapshot), args.out
    )
    print(f"{flattened_df.count()} values in {args.out}")


def _backfill_picks(args: Namespace) -> None:
    """Run the screens for the archived editions that have no picks yet."""
    spark = build_session()
    companies = ListingArchive(spark, args.archive).companies.read()
    dates = BackfillStore(spark, args.out).backfill(
        companies, read_input(spark, "payload_feed", args.feed), args.redo
    )
    print("Screened editions:", *dates)


def _run_stream_job(args: Namespace) -> None:
    """Start or resume a streaming job."""
    spark = build_session()
    job_class = STREAM_JOBS[args.job]
    extra_args = (
        [_companies(spark, args)] if job_class in (IndustryDaily, LiveScreen) else []
    )
    job = job_class(spark, args.out, *extra_args)
    if job_class is SnapshotFill and args.seed:
        job.seed(read_snapshot(spark, args.seed))
    if job_class is ListingMaster:
        source = stream_listing_files(spark, args.source, args.batch_bytes)
    else:
        source = stream_input(spark, "payload_feed", args.source, args.batch_bytes)
    job.start(source, args.every).awaitTermination()


def _run_query(args: Namespace) -> None:
    """Run a ready-made query on a data folder, or list the queries."""
    if args.name is None:
        for name, query in QUERIES.items():
            print(f"{name:40}{query.__doc__}")
        return
    result = QUERIES[args.name](build_session(), _get_required_option(args, "data"))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _companies(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_companies(
        spark, _get_required_option(args, "listing"), args.listing_format
    )


def _get_required_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise ValueError(f"This needs --{option}")
    return getattr(args, option)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="peerscreen", description="Rank listed companies by their fundamentals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_listing_args(
        subparser: ArgumentParser, required: bool, dest: str = "listing"
    ) -> None:
        subparser.add_argument(
            "--listing", dest=dest, required=required, help="the company list"
        )
        subparser.add_argument(
            "--listing-format",
            choices=LISTING_FORMATS,
            default="csv",
            help="default: csv",
        )

    run = add_command("run", _run_screens)
    run.add_argument(
        "--config",
        help="a local JSON file of settings, which the other options override",
    )
    add_listing_args(run, required=False, dest="listing_path")
    run.set_defaults(listing_format=None)
    run.add_argument(
        "--feed", dest="feed_path", help="the Parquet log of the provider's answers"
    )
    run.add_argument("--out", dest="out_dir", help="where run folders are made")
    run.add_argument(
        "--provider",
        help="module:function that returns a ticker's payload; else the feed is only read",
    )
    run.add_argument(
        "--max-tickers", type=int, help="screen only the first companies of the list"
    )
    run.add_argument(
        "--cache",
        dest="cache_enabled",
        action="store_const",
        const=True,
        help="reuse stored payloads",
    )
    run.add_argument(
        "--cache-path", help="the snapshot's folder; default: <out>/snapshot"
    )
    run.add_argument(
        "--cache-seed", dest="cache_seed_path", help="a Parquet snapshot to start from"
    )

    profiles = add_command("profiles", _run_profiles)
    add_listing_args(profiles, required=True)
    profiles.add_argument(
        "--specs", required=True, help="the Parquet table of saved specs"
    )
    profiles.add_argument("--snapshot", required=True, help="the stored payloads")
    profiles.add_argument(
        "--out", required=True, help="where reports and run records go"
    )

    load = add_command("load-listings", _load_listings)
    add_listing_args(load, required=True)
    load.add_argument(
        "--archive",
        required=True,
        help="the folder of the company, quarantine and history tables",
    )

    snapshot = add_command("snapshot", _write_snapshot)
    snapshot.add_argument("action", choices=["compact", "refresh", "upsert"])
    snapshot.add_argument("--store", required=True, help="the snapshot's folder")
    snapshot.add_argument("--seed", help="a Parquet snapshot to start from")
    snapshot.add_argument("--feed", help="the Parquet log of the provider's answers")
    add_listing_args(snapshot, required=False)

    flatten = add_command("flatten", _flatten_payloads)
    flatten.add_argument("--snapshot", required=True, help="the stored payloads")
    flatten.add_argument("--out", required=True, help="the folder of the table")

    backfill = add_command("backfill", _backfill_picks)
    backfill.add_argument(
        "--archive", required=True, help="the folder that load-listings wrote"
    )
    backfill.add_argument(
        "--feed", required=True, help="the Parquet log of the provider's answers"
    )
    backfill.add_argument("--out", required=True, help="the table of picks by edition")
    backfill.add_argument(
        "--redo",
        nargs="*",
        type=date.fromisoformat,
        default=[],
        help="editions to screen again",
    )

    stream = add_command("stream", _run_stream_job)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--source", required=True, help="the folder in which feed or listing files land"
    )
    stream.add_argument(
        "--out", required=True, help="the folder of the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="take up whole files up to this size at once"
    )
    stream.add_argument("--seed", help="for snapshot-fill: a snapshot to start from")
    add_listing_args(stream, required=False)

    query = add_command("query", _run_query)
    query.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    query.add_argument(
        "--data", help="a folder with the input tables as <name>.parquet"
    )
    query.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its top",
    )
    return parser
