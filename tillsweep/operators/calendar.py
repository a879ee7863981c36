"""Reporting periods and their calendar dates."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tillsweep.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it begins on {self.first}"
            )

    @classmethod
    def month_of(cls, day: date) -> Self:
        first = day.replace(day=1)
        return cls(first, (first + timedelta(31)).replace(day=1) - timedelta(1))

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def month_starts(self) -> list[date]:
        return sorted({day.replace(day=1) for day in self.days()})

    def calendar(
        self, spark: SparkSession, col_name: str = "business_date"
    ) -> DataFrame:
        """Return a date spine with one row per day, so results can include days with no activity."""
        offsets = spark.range(len(self.days()), numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(col_name)
        )

    def covers(self, col_name: str) -> Column:
        """Return a range predicate for timestamps in the period that supports Parquet pushdown."""
        start = timestamp_ntz_literal(datetime.combine(self.first, time.min))
        end = timestamp_ntz_literal(datetime.combine(self.last, time.max))
        return col(col_name).between(start, end)
