"""The scheme's accounting books: a snapshot of the input tables plus later changes in the store.

Settled transactions are immutable, so their table is append-only until the month is closed. The
unsettled backlog is small, and each settlement splits it into rows assigned a lodgement number
("stamped") and rows carried forward. Daily writes therefore scale with the backlog rather than the
history, and reading transactions needs no join unless a repair has released lodgement numbers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillsweep.functions.rules import is_settled
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.operators.upserts import in_batch_range
from tillsweep.plans.feed.verdicts import (
    filter_accepted,
    filter_rejected,
    classify_feed_rows,
    to_unpaid_transactions,
)
from tillsweep.plans.settlement.payouts import BAD_ACCOUNT, is_paid
from tillsweep.sources import schemas
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.store import Store, Table
from tillsweep.sources.tables import (
    Source,
    Tables,
    empty_table,
    open_tables,
    union_with_archives,
)

# Live transactions settled by this store; after its first month-end close, all live settled rows.
SETTLED = Table("settled", schemas.TRANSACTIONS)
# Transactions that the last settlement left unpaid.
CARRIED_FORWARD = Table("carried", schemas.TRANSACTIONS, key=("txn_id",))
# Unpaid transactions ingested since the last settlement.
INGESTED = Table("added", schemas.TRANSACTIONS)
LEDGER = Table("ledger", schemas.LEDGER)
QUARANTINE = Table(
    "quarantine", {**schemas.FEED, "reason": "string", "copies": "bigint"}
)
# The outcome of each settlement for every merchant with unsettled transactions.
PAYOUTS = Table(
    "payouts",
    {
        "business_date": "date",
        "merchant_id": "bigint",
        "title": "string",
        "bsb": "string",
        "account_nr": "string",
        "txn_count": "bigint",
        "total_cents": "bigint",
        "outcome": "string",
        "lodgement_nr": "string",
        "piece": "bigint",
        "batch": "bigint",
    },
)
# Lodgement number assignments released by a repair.
RELEASED_STAMPS = Table(
    "released_stamps",
    {
        "txn_id": "bigint",
        "old_lodgement_nr": "string",
        "amount_cents": "bigint",
        "merchant_id": "bigint",
    },
)
# Full copy of the bank file register, written once the store first modifies it.
BANK_FILES = Table("bank_files", schemas.BANK_FILES)
_LAST_COUNTER_KEY = "last_counter"
_CLOSED_MONTHS_KEY = "closed_months"


def archive_table(month: date) -> Table:
    """Return the store's archive table for a month, which has its own Parquet directories."""
    return Table(f"archive_{month:%Y_%m}", schemas.TRANSACTIONS)


@dataclass(frozen=True)
class Books:
    """Reads and updates the books. Other readers see changes only after the store commits."""

    tables: Tables
    store: Store

    @classmethod
    def open(cls, spark: SparkSession, source: Source, store_dir: str) -> Self:
        return cls(open_tables(spark, source), Store(spark, store_dir))

    @classmethod
    def trial(cls, spark: SparkSession, source: Source) -> Self:
        """Open the input tables with an empty scratch store for a dry run."""
        return cls.open(spark, source, new_scratch_dir(spark, "books"))

    def unsettled(self) -> DataFrame:
        if self.store.has(CARRIED_FORWARD):
            carried_forward = self.store.read(CARRIED_FORWARD)
        else:
            carried_forward = self.tables.live_transactions.where(~is_settled())
        return carried_forward.unionByName(self.store.read(INGESTED))

    def ever_stamped(self) -> DataFrame:
        """Return a row per transaction and assigned lodgement number, including released ones."""
        return union_with_archives(self._live_stamped(), self.archives())

    def settled(self) -> DataFrame:
        return union_with_archives(self._live_settled(), self.archives())

    def transactions(self) -> DataFrame:
        """Return all loaded transactions, both live and archived."""
        return union_with_archives(self.live_transactions(), self.archives())

    def live_transactions(self) -> DataFrame:
        return self._live_settled().unionByName(self.unsettled())

    def archives(self) -> list[DataFrame]:
        """Return the archive tables for closed months, if any."""
        return [*self.tables.archives, *self._stored_archives()]

    def archived(self, month: date | None = None) -> DataFrame:
        """Return archived transactions with their `archive_month`, reading only `month` if set."""
        empty_df = empty_table(self.store.spark, schemas.ARCHIVE)
        df = reduce(lambda a, b: a.unionByName(b), self.archives(), empty_df)
        return (
            df
            if month is None
            else df.where(col("archive_month") == month.replace(day=1))
        )

    def stored_transactions(self) -> DataFrame:
        """Return the transactions persisted in the store, including every one it ingested."""
        settled, carried_forward, ingested = (
            self.store.read(table) for table in (SETTLED, CARRIED_FORWARD, INGESTED)
        )
        live = settled.unionByName(carried_forward).unionByName(ingested)
        return union_with_archives(live, self._stored_archives())

    def ledger(self) -> DataFrame:
        return self.tables.ledger.unionByName(self.store.read(LEDGER))

    def bank_files(self) -> DataFrame:
        """Return the register: one row per bank file published from these books by any store."""
        return (
            self.store.read(BANK_FILES)
            if self.store.has(BANK_FILES)
            else self.tables.bank_files
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected feed rows with their rejection reasons."""
        return self.store.read(QUARANTINE)

    def held_merchants(self) -> DataFrame:
        """Return the merchant payouts withheld because of invalid bank details."""
        return self.store.read(PAYOUTS).where(col("outcome") == BAD_ACCOUNT)

    def screen(self, feed: DataFrame) -> DataFrame:
        """Return the feed rows not yet loaded, each with its validation result."""
        return classify_feed_rows(
            feed, self.ever_stamped().unionByName(self.unsettled())
        )

    def load(self, validated_feed: DataFrame) -> DataFrame:
        """Append the accepted rows of a validated feed and quarantine the rest.

        Rows loaded since validation are skipped, so the load is idempotent.
        Returns the ingested transactions.
        """
        if self.store.has(INGESTED):
            existing = self.stored_transactions().where(
                in_batch_range(validated_feed, "txn_id")
            )
            validated_feed = lookup_join(
                validated_feed, existing, "txn_id", "left_anti"
            )
        quarantined = self.quarantine()
        new_rejects = lookup_join(
            filter_rejected(validated_feed),
            quarantined,
            schemas.FEED,
            "left_anti",
            nulls_match=True,
        )
        ingested, _ = run_in_parallel(
            self.store.spark,
            lambda: self.store.append(
                INGESTED, to_unpaid_transactions(filter_accepted(validated_feed))
            ),
            lambda: self.store.append(QUARANTINE, new_rejects),
        )
        return ingested

    def load_feed(self) -> DataFrame:
        """Validate and load the feed, then commit."""
        ingested = self.load(self.screen(self.tables.feed))
        self.store.commit()
        return ingested

    def stamp(
        self,
        payouts: DataFrame,
        piece_assignments: DataFrame | None = None,
        candidates: DataFrame | None = None,
    ) -> None:
        """Assign each paid merchant's lodgement number to all of its unsettled transactions.

        `piece_assignments` maps transactions to credits for merchants with split payouts. If
        `candidates` is given, it must contain every transaction being paid, and the rest of the
        backlog is not rewritten.
        """
        payments = payouts.where(is_paid() & (col("txn_count") > 0))
        lodgement_numbers = lookup_join(self.tables.terminals, payments, "merchant_id")
        unsettled = self.unsettled() if candidates is None else candidates
        join_keys = ["terminal_id"]
        if piece_assignments is not None:
            unsettled = lookup_join(
                unsettled, piece_assignments, "txn_id", "left"
            ).fillna(0, "piece")
            join_keys = [*join_keys, "piece"]
        lodgement_numbers = lodgement_numbers.select(*join_keys, "lodgement_nr")
        assigned = lookup_join(
            unsettled.drop("lodgement_nr"), lodgement_numbers, join_keys, "left"
        )
        ingested = self.store.read(INGESTED)
        self.store.clear(INGESTED)
        if candidates is None:
            self.store.clear(CARRIED_FORWARD)
            self.store.divide(
                assigned, is_settled(), met=SETTLED, unmet=CARRIED_FORWARD
            )
        else:
            paid = self.store.append(SETTLED, assigned.where(is_settled()))
            inserts = ingested.join(paid, "txn_id", "left_anti")
            deletes = paid.join(ingested, "txn_id", "left_anti")
            self.store.upsert(
                CARRIED_FORWARD, inserts.unionByName(deletes), delete_if=is_settled()
            )

    def move_to_archive(self, lodgement_numbers: DataFrame, month: date) -> None:
        """Archive the live transactions matching `lodgement_numbers`, which must be distinct."""
        to_archive = lodgement_numbers.withColumn("leaves", lit(True))
        flagged = lookup_join(self._live_stamped(), to_archive, "lodgement_nr", "left")
        self.store.clear(SETTLED)
        self.store.divide(
            flagged, col("leaves"), met=archive_table(month), unmet=SETTLED
        )
        self.store.notes[_CLOSED_MONTHS_KEY] = sorted(
            map(str, {*self._closed_months(), month})
        )

    def register_files(
        self, files: DataFrame, withdrawing: Sequence[date] = ()
    ) -> None:
        """Register bank files, marking existing files for the `withdrawing` dates as withdrawn."""
        if withdrawing or not self.store.has(BANK_FILES):
            is_withdrawn = col("withdrawn") | col("business_date").isin(*withdrawing)
            files = (
                self.bank_files()
                .withColumn("withdrawn", is_withdrawn)
                .unionByName(files)
            )
            self.store.clear(BANK_FILES)
        self.store.append(BANK_FILES, files)

    def rename_file(self, name: str, new_name: str) -> None:
        is_target = (col("file_name") == name) & ~col("withdrawn")
        updated_name = when(is_target, new_name).otherwise(col("file_name"))
        files = self.bank_files().withColumn("file_name", updated_name)
        self.store.clear(BANK_FILES)
        self.store.append(BANK_FILES, files)

    def noted_counter(self, day: date) -> int | None:
        """Return the last lodgement counter if the store last posted on `day`, otherwise None."""
        return self.store.notes.get(_LAST_COUNTER_KEY, {}).get(str(day))

    def note_counter(self, day: date, counter: int) -> None:
        self.store.notes[_LAST_COUNTER_KEY] = {str(day): counter}

    def forget_counter(self) -> None:
        self.store.notes.pop(_LAST_COUNTER_KEY, None)

    def _closed_months(self) -> list[date]:
        return [
            date.fromisoformat(month)
            for month in self.store.notes.get(_CLOSED_MONTHS_KEY, [])
        ]

    def _stored_archives(self) -> list[DataFrame]:
        return [
            self.store.read(archive_table(month)).withColumn(
                "archive_month", lit(month)
            )
            for month in self._closed_months()
        ]

    def _live_stamped(self) -> DataFrame:
        stored = self.store.read(SETTLED)
        if self._closed_months():
            return stored
        return self.tables.live_transactions.where(is_settled()).unionByName(stored)

    def _live_settled(self) -> DataFrame:
        released = self.store.read(RELEASED_STAMPS).withColumnRenamed(
            "old_lodgement_nr", "lodgement_nr"
        )
        settled = self._live_stamped().join(
            released, ["txn_id", "lodgement_nr"], "left_anti"
        )
        return settled.select(*schemas.TRANSACTIONS)
