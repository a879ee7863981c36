"""The daily banking summary report: each day's credits and debits, followed by totals.

All figures come from the ledger, so any past day can be regenerated, and a whole period is
processed in a single pass. The register supplies the names of each day's bank files.
"""

from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tillsweep.functions.accounts import bsb_text
from tillsweep.functions.money import format_dollars
from tillsweep.functions.reports import (
    HEADER_LINE_COUNT,
    build_report_footer,
    build_report_header,
    number_lines,
)
from tillsweep.functions.rules import is_credit
from tillsweep.functions.text import (
    spaces,
    pad_or_truncate,
    left_aligned,
    right_aligned,
)
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.calendar import Period
from tillsweep.operators.ordered import NullsLast, OrderedGroups, row_position
from tillsweep.plans.banking import layout
from tillsweep.plans.banking.register import get_active_files
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.ledger import control_totals
from tillsweep.sources.documents import (
    MULTIPART,
    build_file_name,
    parse_file_date,
    build_day_prefix,
    is_valid_tag,
    publish_documents,
)
from tillsweep.sources.files import FileSystem
from tillsweep.sources.outbox import queue_documents, get_pending_deliveries
from tillsweep.sources.scratch import materialize

FILE_PREFIX = "DailyBankingSummary"

# Static report text.
TITLE = " " * 33 + "DAILY DESKBANK SUMMARY"
COLUMNS = {
    "Merchant ID": 11,
    "Merchant Name": 29,
    "Account Number": 17,
    "Debit": 12,
    "Credit": 12,
}
TOTAL_LABEL = "BALANCE TOTAL".ljust(63)
TOTAL_RULE = " " * 63 + "------------  ------------"
BANK_FILE_LABEL = "Deskbank file Name : "


def filter_entries_by_period(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the ledger entries created in the period, with a `report_date` column added."""
    return ledger.where(period.covers("created_ts")).withColumn(
        "report_date", truncate_to_date("created_ts")
    )


def entry_kind() -> Column:
    return when(is_credit(), "credit").otherwise("debit")


def payee_id() -> Column:
    """Return the merchant ID, or null for debits, whose payer ID could be mistaken for one."""
    return when(is_credit(), col("merchant_id"))


def split_debit_credit(ledger: DataFrame) -> DataFrame:
    """Split amounts into `debit_cents` and `credit_cents`, and null out `merchant_id` on debits."""
    amount = col("amount_cents")
    return ledger.withColumns(
        {
            "merchant_id": payee_id(),
            "debit_cents": when(~is_credit(), amount),
            "credit_cents": when(is_credit(), amount),
        }
    )


@cache
def entry_line() -> Column:
    return concat_ws(
        "  ",
        left_aligned(payee_id(), COLUMNS["Merchant ID"]),
        pad_or_truncate(col("title"), COLUMNS["Merchant Name"]),
        concat(left_aligned(bsb_text(), 7), left_aligned(col("account_nr"), 10)),
        when(is_credit(), spaces(COLUMNS["Debit"])),
        _format_money("amount_cents"),
    )


def daily_totals(entries: DataFrame, period: Period) -> DataFrame:
    """Compute control totals per report date, with zeros for days without entries."""
    totals = entries.groupBy("report_date").agg(*control_totals())
    days = period.calendar(entries.sparkSession, "report_date")
    return days.join(totals, "report_date", "left").fillna(0)


@dataclass(frozen=True)
class SummaryReports:
    """Body lines and daily totals for a period's reports. Bank file names are added by `lines`."""

    body: DataFrame
    totals: DataFrame

    @classmethod
    def of(cls, ledger: DataFrame, period: Period) -> Self:
        # The materialized ID is a tiebreaker, so even duplicate entries can be split across slices.
        entries = materialize(
            filter_entries_by_period(ledger, period).select(
                "report_date",
                "tran_code",
                "amount_cents",
                "lodgement_nr",
                entry_line().alias("line"),
                monotonically_increasing_id().alias("entry_id"),
            )
        )
        sort_keys = NullsLast("lodgement_nr"), "line", "entry_id"
        body = (
            OrderedGroups.of(entries, ["report_date"], sort_keys)
            .measure(position=row_position())
            .rows.select(
                "report_date",
                (col("position") + HEADER_LINE_COUNT).alias("line_no"),
                entry_kind().alias("line_kind"),
                "line",
            )
        )
        return cls(body, daily_totals(entries, period))

    def lines(self, tag: str, bank_files: DataFrame | None = None) -> DataFrame:
        """Return (file_name, line_no, line_kind, line) for one complete report per day.

        One trailer line lists the day's active registered files across all tags, in lodgement
        order. A day with no such files falls back to the default file name for `tag`.
        """
        day = col("report_date")
        totals = self.totals
        bank_file_names = build_file_name(layout.FILE_PREFIX, day, tag)
        if bank_files is not None:
            totals = totals.join(
                _join_file_names_by_day(bank_files), "report_date", "left"
            )
            bank_file_names = coalesce("names", bank_file_names)
        header_footer = totals.select(
            day, inline(_render_header_footer(day, bank_file_names))
        )
        file_name = build_file_name(FILE_PREFIX, day, tag).alias("file_name")
        return self.body.unionByName(header_footer).select(
            file_name, "line_no", "line_kind", "line"
        )


def publish_summaries(
    ledger: DataFrame,
    period: Period,
    tag: str,
    folder: str,
    bank_files: DataFrame | None = None,
) -> DataFrame:
    """Publish the period's reports and return their lines. Other days' reports are unchanged."""
    lines = SummaryReports.of(ledger, period).lines(tag, bank_files)
    publish_documents(lines, folder, MULTIPART)
    return lines


def queue_summaries(books: Books, days: list[date], tag: str, folder: str) -> None:
    """Queue the reports for `days`, to be delivered after the next commit."""
    entries = books.ledger().where(truncate_to_date("created_ts").isin(days))
    reports = SummaryReports.of(entries, Period(min(days), max(days)))
    selected_reports = replace(
        reports, totals=reports.totals.where(col("report_date").isin(days))
    )
    queue_documents(
        books.store, selected_reports.lines(tag, books.bank_files()), folder, MULTIPART
    )


def list_published_reports(
    spark: SparkSession, folder: str, days: list[date]
) -> set[tuple[date, str]]:
    """Return (day, tag) for each report in the folder for `days`."""
    if not days:
        return set()
    pattern = f"{folder}/{{{','.join(build_day_prefix(FILE_PREFIX, day) for day in days)}}}*.dat"
    return _parse_report_names(
        FileSystem(spark, folder).matching(pattern, folders=True), days
    )


def list_queued_reports(
    books: Books, folder: str, days: list[date]
) -> set[tuple[date, str]]:
    """Return (day, tag) for each report for `days` that is pending delivery to the folder."""
    targets = (
        path.rpartition("/") for path in get_pending_deliveries(books.store).values()
    )
    return _parse_report_names(
        [name for parent, _, name in targets if parent == folder], days
    )


def describe_reports(lines: DataFrame) -> DataFrame:
    """Return the date, name, line count and total line of each report in `lines`."""
    total_line = when(col("line").startswith(TOTAL_LABEL), col("line"))
    return (
        lines.groupBy("file_name")
        .agg(count("*").alias("line_count"), F.max(total_line).alias("total_line"))
        .select(
            parse_file_date(FILE_PREFIX).alias("report_date"),
            col("file_name").alias("report_name"),
            "line_count",
            "total_line",
        )
    )


@cache
def _format_money(name: str) -> Column:
    return right_aligned(format_dollars(col(name)), COLUMNS["Credit"])


def _parse_report_names(names: list[str], days: list[date]) -> set[tuple[date, str]]:
    day_by_prefix = {build_day_prefix(FILE_PREFIX, day): day for day in days}
    prefix_len = len(build_day_prefix(FILE_PREFIX, date.min))
    reports = (
        (day_by_prefix.get(name[:prefix_len]), name[prefix_len:].removesuffix(".dat"))
        for name in names
    )
    return {(day, tag) for day, tag in reports if day and is_valid_tag(tag)}


def _join_file_names_by_day(bank_files: DataFrame) -> DataFrame:
    sorted_files = sort_array(collect_list(struct("first_lodgement_nr", "file_name")))
    by_day = get_active_files(bank_files).groupBy(
        col("business_date").alias("report_date")
    )
    return by_day.agg(array_join(sorted_files["file_name"], ", ").alias("names"))


def _render_header_footer(day: Column, bank_file_names: Column) -> Column:
    """Build the array of header, total and footer lines for a row of daily totals."""
    rule_line_no = col("record_count") + HEADER_LINE_COUNT + 1
    total_line = concat(
        lit(TOTAL_LABEL),
        _format_money("debit_cents"),
        spaces(2),
        _format_money("credit_cents"),
    )
    bank_file_line = concat(lit(BANK_FILE_LABEL), bank_file_names)
    return concat(
        number_lines(build_report_header(TITLE, day, COLUMNS), "heading", lit(1)),
        number_lines([TOTAL_RULE], "rule", rule_line_no),
        number_lines([total_line], "total", rule_line_no + 1),
        number_lines(
            build_report_footer(day, bank_file_line), "trailer", rule_line_no + 2
        ),
    )
