"""The range of months that a job processes."""

import calendar
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.errors import RequestError


@dataclass(frozen=True)
class MonthWindow:
    """A range of whole calendar months from ``first_day`` to ``last_day``, inclusive."""

    first_day: date
    last_day: date

    @classmethod
    def of(
        cls,
        begin_year: int,
        begin_month: int,
        end_year: int | None = None,
        end_month: int | None = None,
    ) -> "MonthWindow":
        """Create a window for an inclusive range of months, or one month if no end is given."""
        if (end_year is None) != (end_month is None):
            raise RequestError("give both end_year and end_month, or neither")
        begin = (begin_year, begin_month)
        end = begin if end_year is None else (end_year, end_month)
        for year, month in (begin, end):
            if year not in range(MINYEAR, MAXYEAR + 1) or month not in range(1, 13):
                raise RequestError(f"there is no month {month} of year {year}")
        if end < begin:
            raise RequestError(f"the window ends in {end}, before it begins in {begin}")
        return cls(date(*begin, 1), date(*end, calendar.monthrange(*end)[1]))

    @classmethod
    def parse(cls, first_month: str, last_month: str | None = None) -> "MonthWindow":
        """Create a window from its first and last months in ``YYYY-MM`` format."""
        first, last = (
            date.fromisoformat(f"{month}-01")
            for month in (first_month, last_month or first_month)
        )
        return cls.of(first.year, first.month, last.year, last.month)

    @property
    def months(self) -> list[str]:
        """The months in the window, formatted as ``YYYY-MM``."""
        first, last = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        return [
            f"{index // 12:04}-{index % 12 + 1:02}" for index in range(first, last + 1)
        ]

    def select(self, deliveries: DataFrame) -> DataFrame:
        """Filter rows to the window, using Parquet predicate pushdown and month partition pruning."""
        start_date, end_date = (
            F.lit(str(day)).cast("date") for day in (self.first_day, self.last_day)
        )
        filtered_df = deliveries.filter(
            F.col("file_date").between(start_date, end_date)
        )
        if "file_month" not in deliveries.columns:
            return filtered_df
        months = self.months
        return filtered_df.filter(
            F.col("file_month").between(months[0], months[-1])
        ).drop("file_month")
