"""Fixed-width fraud report listing each flagged card's full history with its first break marked."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, count, inline, lit, when

from tillsweep.functions.money import format_dollars
from tillsweep.functions.nulls import total
from tillsweep.functions.reports import (
    HEADER_LINE_COUNT,
    build_report_footer,
    build_report_header,
    number_lines,
)
from tillsweep.functions.text import left_aligned, right_aligned
from tillsweep.functions.times import truncate_to_date, format_report_date
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, running_sum
from tillsweep.plans.fraud.breaks import fraud_trail
from tillsweep.sources.documents import MULTIPART, build_file_name, publish_documents
from tillsweep.sources.scratch import materialize

FILE_PREFIX = "FR"

# Static report text.
TITLE = " " * 45 + "FRAUD REPORT"
COLUMNS = {
    "Status": 16,
    "Transaction NR": 14,
    "Card ID": 17,
    "Download Date": 13,
    "Terminal ID": 11,
    "Old Amount": 10,
    "Value": 7,
    "New Amount": 10,
    "Transaction SEQ": 15,
}
DETECTED_MARKER = "FRAUD DETECTED >"
AFTER_MARKER = ">"
CLOSING_RULE = "-" * 129


def render_trail_line() -> Column:
    """Format a fraud trail row as a fixed-width report line."""
    status = col("trail_status")
    marker = when(status == "detected", DETECTED_MARKER).when(
        status == "after", AFTER_MARKER
    )
    cells = (
        (right_aligned, marker),
        (right_aligned, col("txn_id")),
        (left_aligned, col("card_id")),
        (right_aligned, format_report_date(truncate_to_date("download_ts"))),
        (right_aligned, col("terminal_id")),
        (right_aligned, format_dollars(col("old_cents"))),
        (right_aligned, format_dollars(col("amount_cents"))),
        (right_aligned, format_dollars(col("new_cents"))),
        (left_aligned, col("lodgement_nr")),
    )
    cell_specs = zip(cells, COLUMNS.values(), strict=True)
    return concat_ws(
        "  ", *(align(value, width) for (align, value), width in cell_specs)
    )


def build_report_lines(
    transactions: DataFrame, report_date: date, tag: str
) -> DataFrame:
    """Return (file_name, line_no, line) for the full report, plus each body line's transaction.

    The report can be as large as the input table, so lines are numbered without a global sort.
    Only the cards are sorted: a line's number is its position within its card, offset by the
    header and the line counts of all preceding cards.
    """
    detail_cols = "card_id", "txn_id", "trail_status"
    trail = materialize(
        fraud_trail(transactions).select(
            *detail_cols, "position", render_trail_line().alias("line")
        )
    )
    line_counts = trail.groupBy("card_id").agg(count("*").alias("lines"))
    offsets = materialize(
        OrderedGroups.of(
            line_counts, [], ["card_id"], spread_like=trail.where(col("position") == 1)
        )
        .measure(lines_so_far=running_sum(col("lines")))
        .rows
    )
    line_no = HEADER_LINE_COUNT + col("lines_so_far") - col("lines") + col("position")
    body = lookup_join(trail, offsets, "card_id").select(
        line_no.alias("line_no"), *detail_cols, "line"
    )
    date_col = lit(report_date)
    header_footer = concat(
        number_lines(build_report_header(TITLE, date_col, COLUMNS), "heading", lit(1)),
        number_lines(
            [CLOSING_RULE, *build_report_footer(date_col)],
            "trailer",
            col("body_lines") + HEADER_LINE_COUNT + 1,
        ),
    )
    header_footer_lines = offsets.agg(total("lines").alias("body_lines")).select(
        inline(header_footer)
    )
    lines = body.unionByName(
        header_footer_lines.drop("line_kind"), allowMissingColumns=True
    )
    return lines.select(
        build_file_name(FILE_PREFIX, date_col, tag).alias("file_name"), "*"
    )


def publish_report(
    transactions: DataFrame, report_date: date, tag: str, output_dir: str
) -> DataFrame:
    """Publish the report, overwriting any earlier one for the same date, and return its lines."""
    lines = build_report_lines(transactions, report_date, tag)
    publish_documents(lines, output_dir, MULTIPART)
    return lines
