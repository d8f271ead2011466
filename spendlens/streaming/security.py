"""Streaming security jobs: hourly request counts per user and the latest access decision per user and project."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.dates import hour_start, date_isin, utc_day
from spendlens.operators.access_requests import (
    REQUEST_KEY,
    authorize_requests,
    latest_decisions,
)
from spendlens.sources import TableSpec, Warehouse
from spendlens.sources.schemas import REQUEST_OUTCOMES
from spendlens.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_stream,
    reduce_and_store_batches,
    upsert_stream,
)

LIVE_HOURLY_ACCESS = TableSpec(
    "live_hourly_access",
    {
        "user_id": "STRING",
        "hour_start": "TIMESTAMP",
        "hourly_requests": "BIGINT",
        "data_exports": "BIGINT",
    },
    day_column="access_day",
    day_of=partial(utc_day, "hour_start"),
)
# The table is append-only, so monthly partitions suffice; file statistics allow data skipping by day within them.
LIVE_SEEN_EVENTS = TableSpec(
    "live_seen_events",
    {
        "audit_id": "STRING",
        "user_id": "STRING",
        "access_day": "DATE",
        "hour_start": "TIMESTAMP",
        "is_export": "BOOLEAN",
    },
    day_column="access_month",
    day_of=partial(F.trunc, "access_day", "month"),
    order_by=("access_day",),
)
LIVE_ACCESS_DECISIONS = TableSpec(
    "live_access_decisions",
    {
        "target_user": "STRING",
        "project_id": "STRING",
        "request_id": "BIGINT",
        "request_type": "STRING",
        "permission_level": "STRING",
        "requested_by": "STRING",
        "requested_at": "TIMESTAMP",
    },
    day_column=REQUEST_OUTCOMES.day_column,
    day_of=REQUEST_OUTCOMES.day_of,
)
LIVE_REFUSED_REQUESTS = TableSpec("live_refused_requests", REQUEST_OUTCOMES.columns)


def track_hourly_access(
    audit: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Count requests and exports per user and hour, deduplicating events regardless of how late they arrive.

    Seen event IDs are stored in a table because streaming state could never evict them.
    Each batch recomputes only the affected days.
    """
    seen_table = warehouse.table(LIVE_SEEN_EVENTS)
    hourly_table = warehouse.table(LIVE_HOURLY_ACCESS)
    events_df = audit.select(
        "audit_id",
        "user_id",
        utc_day("accessed_at").alias("access_day"),
        hour_start("accessed_at").alias("hour_start"),
        F.expr("action = 'data_export' AS is_export"),
    )

    def write_batch(batch_df: DataFrame) -> None:
        days = hourly_table.days_of(batch_df)
        months = {day.replace(day=1) for day in days}
        day_filter = date_isin("access_day", days)
        seen_table.append(
            batch_df.join(
                seen_table.read(seen_table.stored_among(months)).filter(day_filter),
                "audit_id",
                "left_anti",
            )
        )
        by_user_hour = (
            seen_table.read(months).filter(day_filter).groupBy("user_id", "hour_start")
        )
        counts_df = by_user_hour.agg(
            F.count("*").alias("hourly_requests"),
            F.count_if("is_export").alias("data_exports"),
        )
        hourly_table.replace(counts_df, days)

    return [
        reduce_and_store_batches(
            events_df,
            warehouse,
            LIVE_HOURLY_ACCESS,
            write_batch,
            trigger,
            lambda df: df.distinct(),
        )
    ]


def track_access_decisions(
    requests: DataFrame,
    permissions: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Upsert the latest accepted request per user and project, regardless of arrival order.

    Denied and malformed requests are appended to a separate table.
    """
    outcomes_df = authorize_requests(requests, permissions)
    accepted_df = outcomes_df.filter("outcome = 'success'")
    return [
        upsert_stream(
            accepted_df,
            warehouse,
            LIVE_ACCESS_DECISIONS,
            REQUEST_KEY,
            latest_decisions,
            trigger,
        ),
        append_stream(
            outcomes_df.filter("outcome != 'success'"),
            warehouse,
            LIVE_REFUSED_REQUESTS,
            trigger,
        ),
    ]


def get_current_decisions(warehouse: Warehouse) -> DataFrame:
    """Return the latest decision per user and project. The table retains superseded rows until compaction."""
    return latest_decisions(warehouse.read(LIVE_ACCESS_DECISIONS))
