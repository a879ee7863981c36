"""The three fixed-width (120-character) bank file record layouts, used to render and parse."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, substring

from tillsweep.functions.text import (
    spaces,
    pad_or_truncate,
    is_digits,
    replace_line_breaks,
    zero_pad,
)

FILE_PREFIX = "DS"
RECORD_WIDTH = 120

TEXT, DIGITS = "text", "digits"


class RecordLayout:
    """A record type followed by `(name, width, kind)` fields; an int adds that many spaces."""

    def __init__(self, record_type: str, *fields: tuple[str, int, str] | int):
        self.record_type = record_type
        self._fields = [
            (None, field, None) if isinstance(field, int) else field for field in fields
        ]
        self._spans = {}
        start = len(record_type) + 1
        for name, width, _ in self._fields:
            self._spans[name] = start, width
            start += width

    def render(self, **values: Column) -> Column:
        """Render a row as a line. Fields not in `values` default to the column of the same name.

        Text is truncated to fit. Numeric values that do not fit fail the job.
        """
        parts = [lit(self.record_type)]
        for name, width, kind in self._fields:
            if kind == DIGITS:
                parts.append(zero_pad(values.get(name, col(name)), width, name))
            elif kind == TEXT:
                parts.append(pad_or_truncate(values.get(name, col(name)), width))
            else:
                parts.append(spaces(width))
        return replace_line_breaks(concat(*parts))

    def field(self, name: str, line: Column | str = "line") -> Column:
        """Extract a field's raw text from a line."""
        return substring(line, *self._spans[name])

    def largest(self, name: str) -> int:
        """Return the maximum value that a numeric field can hold."""
        return 10 ** self._spans[name][1] - 1

    def matches(self) -> Column:
        """Check that `line` has this record's type and width, and only digits in numeric fields."""
        is_valid = col("line").startswith(self.record_type) & (
            length("line") == RECORD_WIDTH
        )
        for name, width, kind in self._fields:
            if kind == DIGITS:
                is_valid &= is_digits(self.field(name), width, width)
        return is_valid


# Record layouts as specified by the bank.
HEADER = RecordLayout(
    "0",
    17,
    ("reel_sequence", 2, TEXT),
    ("bank_code", 3, TEXT),
    7,
    ("payer_title", 26, TEXT),
    ("payer_bsb", 6, TEXT),
    ("description", 12, TEXT),
    ("date", 6, TEXT),
    40,
)
DETAIL = RecordLayout(
    "1",
    ("bsb", 7, TEXT),
    ("account_nr", 9, DIGITS),
    1,
    ("tran_code", 2, DIGITS),
    ("amount_cents", 10, DIGITS),
    ("title", 32, TEXT),
    ("bank_flag", 3, TEXT),
    ("lodgement_nr", 15, TEXT),
    ("trace", 16, TEXT),
    ("remitter", 16, TEXT),
    ("gst", 8, TEXT),
)
FOOTER = RecordLayout(
    "7",
    ("filler", 7, TEXT),
    12,
    ("net_cents", 10, DIGITS),
    ("credit_cents", 10, DIGITS),
    ("debit_cents", 10, DIGITS),
    24,
    ("record_count", 6, DIGITS),
    40,
)
