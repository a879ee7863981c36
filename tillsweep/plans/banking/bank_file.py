"""Render bank files: a header, one detail record per ledger entry and a control totals footer."""

from dataclasses import dataclass
from functools import cache, lru_cache
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    format_string,
    isnotnull,
    lit,
    nullif,
    posexplode,
    raise_error,
    row_number,
    upper,
    when,
)

from tillsweep.functions.accounts import BSB_DIGITS, bsb_text, padded_account
from tillsweep.functions.text import is_digits
from tillsweep.functions.times import truncate_to_date
from tillsweep.plans.banking.layout import DETAIL, FILE_PREFIX, FOOTER, HEADER
from tillsweep.plans.settlement.ledger import control_totals, with_batch_no
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.sources.documents import build_file_name
from tillsweep.sources.settings import Payer, Settings

# Per-file limits, set by the footer's field widths. The record count also includes the debit.
FILE_LIMITS = BatchLimits(
    FOOTER.largest("record_count") - 1, FOOTER.largest("credit_cents")
)


@dataclass(frozen=True)
class SenderInfo:
    """Sender details written to a bank file's header and footer."""

    payer: Payer
    reel_sequence: str | None
    bank_code: str | None
    description: str | None
    filler: str | None

    @classmethod
    def of(cls, payer: Payer, settings: Settings) -> Self:
        setting_keys = "REELSEQUENCE", "FICODE", "HEADERDESCRIPTION", "FILLER"
        return cls(payer, *map(settings.value, setting_keys))


def render_header(day: Column, envelope: SenderInfo) -> Column:
    return HEADER.render(
        reel_sequence=lit(envelope.reel_sequence),
        bank_code=lit(envelope.bank_code),
        payer_title=lit(envelope.payer.title),
        payer_bsb=lit(envelope.payer.bsb),
        description=lit(envelope.description),
        date=date_format(day, "ddMMyy"),
    )


@cache
def detail_line() -> Column:
    """Render a ledger entry's detail record. Values that could misroute a payment fail the job."""
    bsb_error = raise_error(
        format_string(f"bsb must be {BSB_DIGITS} digits, got '%s'", "bsb")
    )
    return DETAIL.render(
        bsb=when(is_digits(col("bsb"), BSB_DIGITS, BSB_DIGITS), bsb_text()).otherwise(
            bsb_error
        ),
        title=upper("title"),
    )


def render_footer(envelope: SenderInfo) -> Column:
    """Render the footer record from a row of control totals."""
    return FOOTER.render(filler=lit(envelope.filler))


def build_bank_file_lines(
    entries: DataFrame,
    envelope: SenderInfo,
    tag: str,
    by_batch: bool = False,
    offset: int = 0,
) -> DataFrame:
    """Return (file_name, line_no, line) for one file per day with entries, or per batch.

    Set `by_batch` to split by batch. A day's files after the first get the suffix `-2`, `-3` and
    so on after the tag, with `offset` earlier files counted. Each file's lines are numbered in a
    single task, which is safe once its entries have been checked against `FILE_LIMITS`.
    """
    file_no = lit(1)
    if by_batch:
        entries = with_batch_no(entries)
        file_no = col("batch_no")
    file_name = build_file_name(
        FILE_PREFIX,
        truncate_to_date("created_ts"),
        tag,
        nullif(offset + file_no, lit(1)),
    )
    return render_assigned_entries(entries.withColumn("file_name", file_name), envelope)


def render_assigned_entries(entries: DataFrame, envelope: SenderInfo) -> DataFrame:
    """Return (file_name, line_no, line) for ledger entries that already have a `file_name`."""
    details = entries.withColumns(
        {
            "day": truncate_to_date("created_ts"),
            "line": detail_line(),
            "account_key": padded_account(),
        }
    )
    numbered = details.select(
        "file_name", "day", "line", *_position_and_totals_columns()
    )
    return (
        numbered.select(
            "file_name",
            "place",
            posexplode(_wrap_with_header_footer(envelope)).alias("step", "line"),
        )
        .where(isnotnull("line"))
        .selectExpr("file_name", "bigint(place + step) AS line_no", "line")
    )


@cache
def _position_and_totals_columns() -> tuple[Column, ...]:
    """Return an entry's row number (`place`) and its file's totals, using one shuffle and sort."""
    ordered_window = Window.partitionBy("file_name").orderBy(
        "lodgement_nr", "tran_code", "bsb", "account_key", "amount_cents", "line"
    )
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return row_number().over(ordered_window).alias("place"), *control_totals(
        file_window
    )


@lru_cache(maxsize=8)
def _wrap_with_header_footer(envelope: SenderInfo) -> Column:
    """Return [header, detail, footer], with the header null unless first, the footer unless last."""
    position = col("place")
    return array(
        when(position == 1, render_header(col("day"), envelope)),
        "line",
        when(position == col("record_count"), render_footer(envelope)),
    )
