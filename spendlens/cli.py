"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from spendlens import views
from spendlens.functions.dates import as_utc
from spendlens.plans import costs, dashboards, exports, security, statuses, summaries
from spendlens.plans.archive import archive_costs
from spendlens.plans.backfill import backfill_late_usage
from spendlens.plans.compaction import compact
from spendlens.plans.permission_history import extend_permission_history
from spendlens.plans.schedule import ALL_JOBS, JOBS, ScheduledRun
from spendlens.plans.setup import set_up_tables
from spendlens.queries.index import all_queries
from spendlens.session import build_session
from spendlens.sources import Snapshot, StoredFirst, Warehouse, schemas
from spendlens.sources.exports import csv_export_spec
from spendlens.streaming.feeds import read_file_stream, await_all
from spendlens.streaming.jobs import STREAM_JOBS
from spendlens.streaming.sinks import AVAILABLE_NOW, every

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--vendor": {
        "required": True,
        "help": "vendor tag of the compute platform's infrastructure charges",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC unless it has an offset",
    },
    "--days": {
        "type": int,
        "default": 7,
        "help": "how many days to recompute (default: 7)",
    },
    "--keep-days": {
        "type": int,
        "default": 90,
        "help": "for how many days costs stay in detail (default: 90)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the reporting date (default: follow the clock)",
    },
    "--jobs": {
        "nargs": "+",
        "choices": ALL_JOBS,
        "default": JOBS,
        "help": "the jobs (default: the first four)",
    },
    "--changed-since": {
        "type": datetime.fromisoformat,
        "help": "refresh only for rows written since then",
    },
    "--exports": {"required": True, "help": "folder of the exports"},
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '15 minutes'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--database": {"help": "name under which SQL users find the warehouse"},
    "--views": {
        "nargs": "+",
        "choices": dashboards.VIEWS,
        "default": dashboards.VIEWS,
        "metavar": "VIEW",
    },
    "--decisions": {
        "required": True,
        "help": "Parquet folder with the columns id, status and decided_at",
    },
    "--changes": {
        "required": True,
        "help": f"Parquet folder with {', '.join(schemas.STATUS_CHANGES.columns)}",
    },
    "--record-changes": {
        "action": "store_true",
        "help": "also append the refresh's cost changes to the change table",
    },
    "--user": {"help": "whose access to show"},
    "--project": {"dest": "project_id", "help": "the project to follow"},
    "--severity": {"nargs": "+", "help": "the severities to list"},
    "findings": {"choices": statuses.LIFECYCLES},
    "stream": {"choices": STREAM_JOBS},
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables and load their initial data."""
    set_up_tables(Warehouse(spark, args.warehouse), Snapshot(spark, args.data))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Refresh costs, detect anomalies, forecast and monitor. Pass the same --now to resume an interrupted run."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = StoredFirst(warehouse, Snapshot(spark, args.data))
    ScheduledRun(
        feeds, warehouse, args.vendor, as_utc(args.now), args.days, args.record_changes
    ).run(args.jobs)


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Publish the recent cost rollup and the savings recommendations derived from it."""
    warehouse = Warehouse(spark, args.warehouse)
    now = as_utc(args.now)
    feeds = StoredFirst(warehouse, Snapshot(spark, args.data))
    costs.run_cost_etl(feeds, warehouse, now.date(), args.vendor, args.days, now)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill older project-days with late-arriving usage that the refresh missed."""
    warehouse = Warehouse(spark, args.warehouse)
    now = as_utc(args.now)
    feeds = StoredFirst(warehouse, Snapshot(spark, args.data))
    backfill_late_usage(
        feeds, warehouse, now.date(), args.vendor, args.days, now, args.record_changes
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Aggregate expired cost rows into the monthly archive and delete them."""
    archive_costs(
        Warehouse(spark, args.warehouse), as_utc(args.now).date(), args.keep_days
    )


def _advise(spark: SparkSession, args: Namespace) -> None:
    """Write savings recommendations based on the full usage feed and the stored costs."""
    warehouse = Warehouse(spark, args.warehouse)
    now = as_utc(args.now)
    billing_df = Snapshot(spark, args.data).read(schemas.BILLING_USAGE)
    costs.run_savings_advice(
        billing_df, warehouse.read(schemas.PROJECT_COSTS), warehouse, now.date(), now
    )


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Rebuild or refresh the daily and weekly cost summaries."""
    warehouse = Warehouse(spark, args.warehouse)
    as_of = as_utc(args.now).date()
    if args.changed_since is None:
        summaries.rebuild_summaries(
            warehouse.read(schemas.PROJECT_COSTS), warehouse, as_of
        )
    else:
        summaries.refresh_stored_summaries(warehouse, as_of, args.changed_since)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Materialize the dashboard views as tables that any session can query."""
    dashboards.store_views(
        Warehouse(spark, args.warehouse, args.database),
        as_utc(args.now).date(),
        args.views,
    )


def _create_views(spark: SparkSession, args: Namespace) -> None:
    """Register the dashboard, report and row-level security views in the metastore, backed by the warehouse tables."""
    warehouse = _get_metastore_warehouse(spark, args)
    views.create_dashboard_views(warehouse, args.as_of)
    views.create_report_views(warehouse, args.as_of)
    views.create_secured_views(warehouse)


def _override_today(spark: SparkSession, args: Namespace) -> None:
    """Override the reporting date of views that use the current date. Omit --as-of to clear the override."""
    views.override_today(_get_metastore_warehouse(spark, args), args.as_of)


def _get_metastore_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        raise SystemExit(
            "Without a metastore the views would end with this command; use publish instead."
        )
    return Warehouse(spark, args.warehouse, args.database)


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a mixed batch of status changes, record each outcome and show the counts by outcome."""
    changes_df = spark.read.schema(schemas.STATUS_CHANGES.schema).parquet(args.changes)
    statuses.apply_status_changes(Warehouse(spark, args.warehouse), changes_df).groupBy(
        "outcome"
    ).count().show()


def _set_status(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of decisions on anomalies, savings recommendations or security alerts."""
    decisions_df = spark.read.schema(statuses.DECISIONS_SCHEMA).parquet(args.decisions)
    statuses.update_statuses(
        Warehouse(spark, args.warehouse),
        statuses.LIFECYCLES[args.findings],
        decisions_df,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the cost table into a small number of files, sorted by project."""
    compact(Warehouse(spark, args.warehouse).table(schemas.PROJECT_COSTS))


def _track_permissions(spark: SparkSession, args: Namespace) -> None:
    """Update the permission history from new requests. Run before apply-requests, which can change who is an admin."""
    warehouse = Warehouse(spark, args.warehouse)
    requests_df = Snapshot(spark, args.data).read(schemas.ACCESS_REQUESTS)
    outcomes_df = extend_permission_history(
        requests_df, warehouse.read(schemas.USER_PERMISSIONS), warehouse
    )
    outcomes_df.groupBy("outcome").count().show()


def _apply_requests(spark: SparkSession, args: Namespace) -> None:
    """Evaluate and apply new grant and revoke requests."""
    requests_df = Snapshot(spark, args.data).read(schemas.ACCESS_REQUESTS)
    security.process_access_requests(requests_df, Warehouse(spark, args.warehouse))


def _security_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write alerts for access bursts, orphaned grants and excessive privileges."""
    warehouse = Warehouse(spark, args.warehouse)
    security.raise_security_alerts(warehouse, warehouse, as_utc(args.now))


def _security_maintenance(spark: SparkSession, args: Namespace) -> None:
    """Deactivate the grants of dormant users, then purge old audit events and resolved alerts."""
    security.maintain_security(
        Warehouse(spark, args.warehouse), as_utc(args.now).date()
    )


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export six tables as CSV."""
    exports.export_csv(Warehouse(spark, args.warehouse), Warehouse(spark, args.exports))


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite six warehouse tables with a previous CSV export."""
    csv_paths = {
        spec: f"{args.exports}/{csv_export_spec(spec).name}"
        for spec in exports.EXPORTED_TABLES
    }
    exports.load_csv(csv_paths, Warehouse(spark, args.warehouse))


def _export_bi(spark: SparkSession, args: Namespace) -> None:
    """Export last month's cost rows with project-level metrics."""
    warehouse = Warehouse(spark, args.warehouse)
    export_warehouse = Warehouse(spark, args.exports)
    exports.export_for_bi(warehouse, export_warehouse, as_utc(args.now).date())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process a streaming job's available input files, once or at a fixed interval."""
    job = STREAM_JOBS[args.stream]
    warehouse = Warehouse(spark, args.warehouse)
    trigger = every(args.every) if args.every else AVAILABLE_NOW
    await_all(
        job.start(
            read_file_stream(spark, args.inbox, job.feed), warehouse, warehouse, trigger
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or job against a snapshot folder. Jobs run on a temporary copy."""
    query = all_queries()[args.query]
    query_params = inspect.signature(query).parameters
    now = as_utc(args.now)
    options = {
        name: value
        for name in ("user", "vendor", "project_id", "severity")
        if (value := getattr(args, name))
    }
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(f"{args.query} takes no {' or '.join(sorted(unsupported))}.")
    time_options = {
        name: value
        for name, value in {"now": now, "as_of": now.date()}.items()
        if name in query_params
    }
    result_df = query(spark, args.data, **time_options, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


# Maps each command to its handler and options. A trailing "?" makes a normally required option optional.
_COMMANDS = {
    "setup": (_setup, "--data --warehouse"),
    "run": (_run, "--data --warehouse --vendor --now --days --jobs --record-changes"),
    "etl": (_etl, "--data --warehouse --vendor --now --days"),
    "backfill": (
        _backfill,
        "--data --warehouse --vendor --now --days --record-changes",
    ),
    "archive": (_archive, "--warehouse --now --keep-days"),
    "advise": (_advise, "--data --warehouse --now"),
    "summarise": (_summarise, "--warehouse --now --changed-since"),
    "publish": (_publish, "--warehouse --database --now --views"),
    "create-views": (_create_views, "--warehouse --database --as-of"),
    "override-today": (_override_today, "--warehouse --database --as-of"),
    "apply-changes": (_apply_changes, "--warehouse --changes"),
    "set-status": (_set_status, "findings --warehouse --decisions"),
    "compact": (_compact, "--warehouse"),
    "track-permissions": (_track_permissions, "--data --warehouse"),
    "apply-requests": (_apply_requests, "--data --warehouse"),
    "security-alerts": (_security_alerts, "--warehouse --now"),
    "security-maintenance": (_security_maintenance, "--warehouse --now"),
    "export-csv": (_export_csv, "--warehouse --exports"),
    "import-csv": (_import_csv, "--warehouse --exports"),
    "export-bi": (_export_bi, "--warehouse --exports --now"),
    "stream": (_stream, "stream --inbox --warehouse --every"),
    "query": (
        _query,
        "query --data --now --user --vendor? --project --severity --output",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="spendlens", description="Cloud-spend analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            flag = option.removesuffix("?")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({} if flag == option else {"required": False})
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    args.action(spark or build_session(), args)
