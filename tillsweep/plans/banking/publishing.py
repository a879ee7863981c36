"""Publish bank files so that each payment appears exactly once and is never lost from the folder.

Files are staged and registered, committed with their payments, and only then renamed to their
final paths. A settlement only adds files. A reissue or recovery supersedes files from its own
books, and leaves untouched any file with payments missing from them, such as another store's.
"""

import logging
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tillsweep.plans.banking import register, summary
from tillsweep.plans.banking.bank_file import (
    FILE_LIMITS,
    SenderInfo,
    build_bank_file_lines,
)
from tillsweep.plans.banking.layout import FILE_PREFIX
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.settle import Terms, settle
from tillsweep.sources import outbox
from tillsweep.sources.documents import SINGLE_FILE, validate_tag, build_day_prefix
from tillsweep.sources.settings import Settings, read_payer

log = logging.getLogger(__name__)

_FILE_NAME_PATTERN = re.compile(
    rf"{FILE_PREFIX}_(?P<day>[0-9]{{8}})_(?P<tag>.+?)(-(?P<no>[0-9]+))?\.dat"
)


@dataclass(frozen=True)
class Dispatch:
    """Publishing configuration for bank files: the sender, output folder and file tag.

    With `limits`, a settlement is split into as many files as needed. Without, a settlement that
    overflows a single file fails.
    """

    envelope: SenderInfo
    folder: str
    tag: str
    limits: BatchLimits | None = None

    @classmethod
    def check(
        cls,
        books: Books,
        tag: str,
        folder: str | None = None,
        limits: BatchLimits | None = None,
        terms: Terms | None = None,
    ) -> Self:
        """Build a validated configuration, failing if a required setting is missing.

        OUTPUT_DIRECTORY is required unless `folder` is given.
        """
        settings = terms.settings if terms else Settings(books.tables.parameters)
        payer = (
            terms.payer if terms else read_payer(books.tables.organisations, settings)
        )
        folder = folder or settings.output_folder(books.store.root)
        return cls(SenderInfo.of(payer, settings), folder, validate_tag(tag), limits)

    def queue(self, books: Books, entries: DataFrame, day: date) -> None:
        """Queue and register a settlement's files under names not previously used for that day.

        If a rerun on another store finds an identical file in the folder, it reuses that file's
        name to avoid duplicating the payments.
        """
        store, folder = books.store, self.folder
        registered, unregistered = _get_used_file_names(books, folder, day)
        offset = _max_file_number(registered | unregistered, self.tag)
        lines = build_bank_file_lines(
            entries, self.envelope, self.tag, bool(self.limits), offset
        )
        if not (staged := outbox.queue_documents(store, lines, folder, SINGLE_FILE)):
            return
        books.register_files(register.build_register_rows(store.spark, staged))
        for name, duplicate in register.find_duplicate_files(
            store.spark, staged, folder, unregistered
        ).items():
            _rename_bank_file(books, folder, name, duplicate)
            outbox.allow_overwrite(store, f"{folder}/{duplicate}")
            unregistered.remove(duplicate)
        if unregistered:
            log.warning(
                "the books do not know %s; audit the folder",
                ", ".join(sorted(unregistered)),
            )

    def queue_anew(
        self, books: Books, entries: DataFrame, days: list[date], by_batch: bool = False
    ) -> None:
        """Queue and register full-day files, replacing all files the books own for `days`.

        The books own a file if it is registered or contains no payment missing from their ledger.
        """
        store = books.store
        date_filter = col("business_date").isin(days)
        previous_files = register.get_active_files(books.bank_files()).where(
            date_filter
        )
        lines = build_bank_file_lines(entries, self.envelope, self.tag, by_batch)
        staged = outbox.queue_documents(store, lines, self.folder, SINGLE_FILE)
        books.register_files(
            register.build_register_rows(store.spark, staged), withdrawing=days
        )
        existing_names = register.list_bank_file_names(store.spark, self.folder, days)
        if not existing_names:
            return

        current_files = register.get_active_files(books.bank_files()).where(date_filter)
        replacements = {row.file_name: row for row in current_files.collect()}
        registered = {row.file_name for row in previous_files.collect()}
        ledger_matches = register.match_files_to_ledger(
            books, self.folder, existing_names
        ).collect()
        matches_by_name = {row.file_name: row for row in ledger_matches}
        for name in existing_names:
            old = matches_by_name.get(name)
            new = replacements.get(name)
            if old and not old.is_booked and name not in registered:
                log.warning("%s holds payments that these books lack, and stays", name)
            elif new and (not old or _spans(new, old.lowest, old.highest)):
                outbox.allow_overwrite(store, f"{self.folder}/{name}")
            else:
                outbox.queue_withdrawal(store, f"{self.folder}/{name}")

    def renew_summaries(self, books: Books, days: list[date]) -> None:
        """Regenerate and queue the published summaries for `days`, whose bank files have changed.

        Days with unregistered files keep their existing summary, since a new one would omit those
        files. Summaries that this job has already queued are skipped.
        """
        spark = books.store.spark
        if not (published := summary.list_published_reports(spark, self.folder, days)):
            return
        registered = books.bank_files().where(col("business_date").isin(days)).collect()
        existing_names = set(register.list_bank_file_names(spark, self.folder, days))
        unregistered = existing_names - {row.file_name for row in registered}
        days_by_tag = defaultdict(list)
        for day, tag in sorted(
            published - summary.list_queued_reports(books, self.folder, days)
        ):
            if not any(
                name.startswith(build_day_prefix(FILE_PREFIX, day))
                for name in unregistered
            ):
                days_by_tag[tag].append(day)
        for tag, stale_days in days_by_tag.items():
            summary.queue_summaries(books, stale_days, tag, self.folder)


def deliver(books: Books) -> list[str]:
    """Deliver committed documents and return the paths of the bank files that were pending.

    If a file's name collides with a file containing different payments, it gets the next available
    number, and that day's queued summaries, under any tag, are regenerated with the new name.
    """
    store = books.store
    for staged, target in outbox.get_blocked_deliveries(store).items():
        folder, _, name = target.rpartition("/")
        if register.find_duplicate_files(store.spark, [staged], folder, [name]):
            outbox.allow_overwrite(store, target)
            continue
        date_digits, tag = _FILE_NAME_PATTERN.fullmatch(name).group("day", "tag")
        day = datetime.strptime(date_digits, "%d%m%Y").date()
        file_no = (
            _max_file_number(set.union(*_get_used_file_names(books, folder, day)), tag)
            + 1
        )
        new_name = f"{build_day_prefix(FILE_PREFIX, day)}{tag}-{file_no}.dat"
        log.warning("%s is taken, so its payments are published as %s", name, new_name)
        _rename_bank_file(books, folder, name, new_name)
        for _, report_tag in sorted(summary.list_queued_reports(books, folder, [day])):
            summary.queue_summaries(books, [day], report_tag, folder)
        store.commit()
    delivered = outbox.deliver_documents(store)
    return [
        path
        for path in delivered
        if _FILE_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
    ]


def pay_and_publish(
    books: Books, terms: Terms, dispatch: Dispatch, as_of: datetime
) -> list[str]:
    """Settle the loaded transactions, at any time of day, and return the new bank files' paths.

    Documents committed by an interrupted step are delivered first. Nothing new is published if
    there are no payouts. An existing summary for the day is regenerated to list the new files too.
    """
    deliver(books)
    entries = settle(books, terms, as_of, dispatch.limits, capacity=FILE_LIMITS)
    dispatch.queue(books, entries, as_of.date())
    if outbox.get_pending_deliveries(books.store):
        dispatch.renew_summaries(books, [as_of.date()])
    books.store.commit()
    return deliver(books)


def _spans(
    file: Row, min_lodgement_nr: str | None, max_lodgement_nr: str | None
) -> bool:
    return (
        file.first_lodgement_nr <= (min_lodgement_nr or "")
        and (max_lodgement_nr or "") <= file.last_lodgement_nr
    )


def _rename_bank_file(books: Books, folder: str, name: str, new_name: str) -> None:
    outbox.retarget_document(books.store, f"{folder}/{name}", f"{folder}/{new_name}")
    books.rename_file(name, new_name)


def _get_used_file_names(
    books: Books, folder: str, day: date
) -> tuple[set[str], set[str]]:
    """Return the day's registered names (even if removed) and the folder's unregistered names."""
    day_files = books.bank_files().where(col("business_date") == day)
    registered = {row.file_name for row in day_files.collect()}
    return (
        registered,
        set(register.list_bank_file_names(books.store.spark, folder, [day]))
        - registered,
    )


def _max_file_number(names: set[str], tag: str) -> int:
    """Return the highest file number for a tag, or 0 if there is none."""
    matches = filter(None, map(_FILE_NAME_PATTERN.fullmatch, names))
    return max(
        (int(match["no"] or 1) for match in matches if match["tag"] == tag), default=0
    )
