"""Registry of streaming jobs and their source and lookup tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlens.session import written
from spendlens.sources import TableSource, TableSpec, Warehouse, schemas
from spendlens.streaming import monitoring, security, usage
from spendlens.streaming.feeds import replay
from spendlens.streaming.sinks import AVAILABLE_NOW, Trigger


@dataclass(frozen=True)
class StreamJob:
    """A job that runs ``track`` on the ``feed`` stream and static ``lookups``. ``arrival`` is the arrival time column."""

    track: Callable[..., list[StreamingQuery]]
    feed: TableSpec
    arrival: str
    lookups: tuple[TableSpec, ...] = ()

    def start(
        self,
        stream: DataFrame,
        tables: TableSource,
        warehouse: Warehouse,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> list[StreamingQuery]:
        """Start the job with a snapshot of the lookup tables. Restart it to pick up changes to them."""
        lookups = [tables.read(spec) for spec in self.lookups]
        if trigger != AVAILABLE_NOW:
            # Materialize the lookups for a long-running job, since other jobs overwrite the underlying files.
            lookups = [written(df) for df in lookups]
        return self.track(stream, *lookups, warehouse, trigger=trigger)

    def backfill(
        self, tables: TableSource, warehouse: Warehouse, num_chunks: int = 3
    ) -> Warehouse:
        """Replay the source table's full history in chunks, restarting the job between chunks."""
        history_df = tables.read(self.feed)
        replay(
            history_df,
            self.feed,
            self.arrival,
            lambda stream: self.start(stream, tables, warehouse),
            num_chunks,
        )
        return warehouse


STREAM_JOBS = {
    "usage-costs": StreamJob(
        usage.track_usage_costs,
        schemas.BILLING_USAGE,
        "ingested_at",
        (schemas.WORKSPACE_CONFIG,),
    ),
    "cluster-activity": StreamJob(
        usage.track_cluster_activity, schemas.BILLING_USAGE, "ingested_at"
    ),
    "cost-alerts": StreamJob(
        monitoring.track_cost_alerts, schemas.PROJECT_COSTS, "created_at"
    ),
    "run-health": StreamJob(
        monitoring.track_run_health, schemas.RUN_LOGS, "created_at"
    ),
    "hourly-access": StreamJob(
        security.track_hourly_access, schemas.AUDIT_LOGS, "accessed_at"
    ),
    "access-decisions": StreamJob(
        security.track_access_decisions,
        schemas.ACCESS_REQUESTS,
        "requested_at",
        (schemas.USER_PERMISSIONS,),
    ),
}
