"""Log the start time, duration and status of each pipeline stage."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from spendlens.functions.dates import as_utc
from spendlens.operators.frames import create_single_row_df
from spendlens.sources import Warehouse
from spendlens.sources.schemas import RUN_LOGS

logger = logging.getLogger(__name__)


@dataclass
class Stage:
    """A running pipeline stage. The caller sets ``rows`` to the output row count."""

    name: str
    execution_id: str
    started: datetime
    rows: int = 0


@contextmanager
def logged_stage(
    warehouse: Warehouse, name: str, execution_id: str | None = None
) -> Iterator[Stage]:
    """Append one row to the run log when the block exits. Exceptions are logged and then re-raised."""
    stage = Stage(name, execution_id or str(uuid.uuid4()), as_utc())
    timer_start = time.monotonic()
    try:
        yield stage
    except Exception as error:
        try:
            _append_log_entry(
                warehouse,
                stage,
                time.monotonic() - timer_start,
                f"{type(error).__name__}: {error}",
            )
        except Exception:
            logger.exception("The failure of stage %s could not be logged.", name)
        raise
    _append_log_entry(warehouse, stage, time.monotonic() - timer_start, None)


def _append_log_entry(
    warehouse: Warehouse,
    stage: Stage,
    elapsed_seconds: float,
    error_message: str | None,
) -> None:
    duration = timedelta(seconds=elapsed_seconds)
    entry = {
        "log_id": str(uuid.uuid4()),
        "pipeline_name": stage.name,
        "execution_id": stage.execution_id,
        "start_time": stage.started,
        "end_time": stage.started + duration,
        "status": "failed" if error_message else "success",
        "rows_processed": 0 if error_message else stage.rows,
        "error_message": error_message,
        "execution_time_seconds": duration.total_seconds(),
    }
    warehouse.table(RUN_LOGS).append(create_single_row_df(warehouse.spark, **entry))
    logger.info(
        "%(pipeline_name)s: %(status)s, %(rows_processed)d rows in %(execution_time_seconds).2f s",
        entry,
    )
