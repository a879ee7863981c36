"""Run logging and the guard that limits settlement to one run per day.

Each run is stored as two events. The opening event records a failure, so a crashed run stays
marked as failed. The closing event records the actual outcome.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, max_by, min_by, when

from tillsweep.functions.times import truncate_to_date, timestamp_ntz_literal
from tillsweep.operators.calendar import Period
from tillsweep.plans.settlement.books import Books
from tillsweep.sources.store import Store, Table

RUN_EVENTS = Table(
    "run_events",
    {
        "run_id": "bigint",
        "event_nr": "int",
        "event_ts": "timestamp_ntz",
        "outcome": "string",
        "remarks": "string",
    },
)
OPENED, CLOSED = 0, 1

# Outcomes and remarks use the wording that operators expect in the log.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
OPENING_REMARKS = "Initial run entry creation"
REFUSAL_REMARKS = "Run has already been run today"
SUCCESS_REMARKS = "Run completed successfully"
ERROR_REMARKS = "ERROR ENCOUNTERED: {kind}: {message}"
NO_REMARKS = "N/A"
REMARKS_WIDTH = 255


@dataclass(frozen=True)
class Run:
    run_id: int
    admitted: bool


def is_successful() -> Column:
    return col("outcome").eqNullSafe(SUCCESS)


def build_run_log(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per run, with its start time and latest state."""
    return events.groupBy("run_id").agg(
        min_by("event_ts", "event_nr").alias("start_ts"),
        max_by("event_ts", "event_nr").alias("end_ts"),
        max_by("outcome", "event_nr").alias("outcome"),
        max_by("remarks", "event_nr").alias("remarks"),
    )


def run_log(books: Books) -> DataFrame:
    """Return the union of the input run log and the runs recorded in the store."""
    return books.tables.run_log.unionByName(build_run_log(books.store.read(RUN_EVENTS)))


def start_run(books: Books, as_of: datetime, retry: bool) -> Run:
    """Log the start of a new run and commit immediately.

    Any earlier run that day blocks it, even a failed one, to force a manual review before further
    payments. An explicit retry is blocked only by a successful run.
    """
    is_same_day = truncate_to_date("start_ts") == lit(as_of.date())
    is_blocking = is_same_day & is_successful() if retry else is_same_day
    last_run_id, blocking_count = (
        run_log(books).agg(F.max("run_id"), count_if(is_blocking)).first()
    )
    run = Run(run_id=(last_run_id or 0) + 1, admitted=not blocking_count)
    _record_run_event(books.store, run, OPENED, as_of, FAILURE, OPENING_REMARKS)
    return run


def finish_run(
    store: Store, run: Run, end_ts: datetime, outcome: str, remarks: str = NO_REMARKS
) -> None:
    """Log the run's outcome and commit it atomically with the run's other writes to the store."""
    _record_run_event(store, run, CLOSED, end_ts, outcome, remarks[:REMARKS_WIDTH])


def find_pending_days(books: Books, period: Period) -> list[date]:
    """Return the days in `period` that still need a run.

    Days with any run in the input log are skipped, because that run's effects are unknown. Runs
    against the store commit their data only on success, so failed ones are safe to retry.
    """
    successful_store_runs = build_run_log(books.store.read(RUN_EVENTS)).where(
        is_successful()
    )
    blocking_runs = books.tables.run_log.unionByName(successful_store_runs).where(
        period.covers("start_ts")
    )
    days_to_skip = blocking_runs.agg(collect_set(truncate_to_date("start_ts"))).first()[
        0
    ]
    return [day for day in period.days() if day not in days_to_skip]


def audit_daily_run_guard(run_log_df: DataFrame) -> DataFrame:
    """Check each run against the once-per-day guard and flag refused runs that succeeded anyway."""
    first_run_id = F.min("run_id").over(Window.partitionBy("run_date"))
    is_refused = col("run_date").isNotNull() & (col("run_id") != first_run_id)
    return run_log_df.withColumn("run_date", truncate_to_date("start_ts")).select(
        "run_id",
        "run_date",
        (~is_refused).alias("admitted"),
        when(is_refused, first_run_id).alias("blocked_by"),
        (is_refused & is_successful()).alias("breach"),
    )


def _record_run_event(
    store: Store,
    run: Run,
    event_nr: int,
    event_ts: datetime,
    outcome: str,
    remarks: str,
) -> None:
    values = (
        lit(run.run_id),
        lit(event_nr),
        timestamp_ntz_literal(event_ts),
        lit(outcome),
        lit(remarks),
    )
    event = (
        store.spark.range(1, numPartitions=1).select(*values).toDF(*RUN_EVENTS.schema)
    )
    store.append(RUN_EVENTS, event)
    store.commit()
