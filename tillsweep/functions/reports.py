"""Header and footer shared by all text reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, date_format, lit, struct, transform

from tillsweep.functions.times import format_report_date

# Static report text.
SYSTEM_TITLE = " " * 30 + "SMARTCARD SETTLEMENT SYSTEM"
DISPATCH_LABEL = "Dispatch Date      : "
END_OF_REPORT_LINE = " " * 41 + "***** End of Report *****"

HEADER_LINE_COUNT = 6

Line = Column | str


def build_report_header(
    title: str, day: Column, column_widths: Mapping[str, int]
) -> list[Line]:
    """Build the `HEADER_LINE_COUNT` header lines for the given column names and widths."""
    column_headers = "  ".join(
        name.ljust(width) for name, width in column_widths.items()
    ).rstrip()
    separator = "  ".join("-" * width for width in column_widths.values())
    return [
        "",
        SYSTEM_TITLE,
        title,
        concat(lit("Date "), format_report_date(day)),
        column_headers,
        separator,
    ]


def build_report_footer(day: Column, *notes: Line) -> list[Line]:
    dispatch_line = concat(lit(DISPATCH_LABEL), date_format(day, "dd MMM yyyy"))
    return [" ", " ", *notes, dispatch_line, END_OF_REPORT_LINE]


def number_lines(lines: Sequence[Line], kind: str, first_line_no: Column) -> Column:
    """Return an array of (line_no, line_kind, line) structs numbered from `first_line_no`."""
    return transform(
        array(*map(lit, lines)),
        lambda line, offset: struct(
            (first_line_no + offset).cast("long").alias("line_no"),
            lit(kind).alias("line_kind"),
            line.alias("line"),
        ),
    )
