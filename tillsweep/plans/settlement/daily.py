"""The daily job: load the feed, settle, write the bank file and the summary, and log the run.

Each run commits twice. The first commit logs its start. The second contains everything else: new
transactions, ledger entries, lodgement numbers, documents and the SUCCESS entry. The work is
therefore atomic wherever a run is interrupted, so a retry pays each merchant exactly once.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsweep.functions.times import timestamp_ntz_literal
from tillsweep.operators.calendar import Period
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.banking.publishing import Dispatch, deliver
from tillsweep.plans.banking.summary import SummaryReports
from tillsweep.plans.settlement import runs
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.runs import Run
from tillsweep.plans.settlement.settle import Terms, settle
from tillsweep.sources.documents import MULTIPART, validate_tag
from tillsweep.sources.outbox import queue_documents
from tillsweep.sources.store import Store, log_write
from tillsweep.sources.tables import Source, Tables, open_tables

RUN_HOUR = 18


@dataclass
class DailySettlement:
    """Daily settlement job for one snapshot of the input directory.

    `tag` is the file name suffix for documents, which are written to `folder` (default:
    OUTPUT_DIRECTORY). A day too large for one bank file fails unless `limits` splits it into
    batches, each with its own debit and file. `with_bulk_feed` also loads the feed of large
    charges. `on_write` is called for each write, and `timer` measures run duration in seconds.
    """

    spark: SparkSession
    source: Source
    store_dir: str
    tag: str
    limits: BatchLimits | None = None
    folder: str | None = None
    with_bulk_feed: bool = False
    on_write: Callable[[str], None] = log_write
    timer: Callable[[], float] = time.monotonic

    def __post_init__(self):
        validate_tag(self.tag)

    def books(self) -> Books:
        """Open the books at the latest commit."""
        return Books(self._tables, Store(self.spark, self.store_dir, self.on_write))

    def run(
        self, as_of: datetime, retry: bool = False, only_delivered: bool = False
    ) -> Run:
        """Run the job unless the once-a-day rule rejects it. Errors are logged and re-raised.

        `as_of` sets the date of the payments and documents. With `only_delivered`, feed rows
        delivered after `as_of` are deferred to a later run.
        """
        start_time = self.timer()

        def record_outcome(store: Store, outcome: str, remarks: str) -> None:
            elapsed = timedelta(seconds=int(self.timer() - start_time))
            runs.finish_run(store, run, as_of + elapsed, outcome, remarks)

        books = self.books()
        run = runs.start_run(books, as_of, retry)
        try:
            deliver(books)
            if run.admitted:
                self._load_and_settle(books, as_of, only_delivered)
        except Exception as error:
            remarks = runs.ERROR_REMARKS.format(
                kind=type(error).__name__, message=error
            )
            record_outcome(self.books().store, runs.FAILURE, remarks)
            raise
        if run.admitted:
            record_outcome(books.store, runs.SUCCESS, runs.SUCCESS_REMARKS)
            deliver(books)
        else:
            record_outcome(books.store, runs.FAILURE, runs.REFUSAL_REMARKS)
        return run

    def catch_up(self, period: Period) -> list[Run]:
        """Backfill the period's pending days in order, using the feed as of each day's run time."""
        books = self.books()
        deliver(books)
        pending_days = runs.find_pending_days(books, period)
        run_times = (
            datetime(day.year, day.month, day.day, RUN_HOUR) for day in pending_days
        )
        return [self.run(as_of, retry=True, only_delivered=True) for as_of in run_times]

    def _load_and_settle(
        self, books: Books, as_of: datetime, only_delivered: bool
    ) -> None:
        terms, day = self._terms, as_of.date()
        dispatch = Dispatch.check(books, self.tag, self.folder, self.limits, terms)

        validated_feed = self._screened_feed
        if only_delivered:
            download_ts = col("download_ts")
            validated_feed = validated_feed.where(
                download_ts.isNull() | (download_ts <= timestamp_ntz_literal(as_of))
            )
        books.load(validated_feed)
        entries = settle(books, terms, as_of, self.limits, capacity=FILE_LIMITS)
        _, summary = run_in_parallel(
            self.spark,
            lambda: dispatch.queue(books, entries, day),
            lambda: SummaryReports.of(books.ledger(), Period(day, day)),
        )
        lines = summary.lines(self.tag, books.bank_files())
        queue_documents(books.store, lines, dispatch.folder, MULTIPART)
        dispatch.renew_summaries(books, [day])

    @cached_property
    def _tables(self) -> Tables:
        return open_tables(self.spark, self.source)

    @cached_property
    def _terms(self) -> Terms:
        return Terms.check(self._tables)

    @cached_property
    def _screened_feed(self) -> DataFrame:
        """The validated feed. This is the only full feed scan, shared by all days of a backfill."""
        feed = self._tables.feed
        if self.with_bulk_feed:
            feed = feed.unionByName(self._tables.bulk_feed)
        return self.books().screen(feed)
