"""Wall-clock time ranges for filtering trips."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive unless ``end_included``)."""

    start: datetime
    end: datetime
    end_included: bool = False

    @classmethod
    def of_year(cls, year: int) -> "Period":
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    @classmethod
    def of_month(cls, year: int, month: int) -> "Period":
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    @property
    def last_instant(self) -> datetime:
        return self.end if self.end_included else self.end - timedelta(microseconds=1)

    def contains(self, column: str = "pickup_datetime") -> Column:
        """Return a predicate for ``column`` falling within the period; null for null timestamps."""
        return expr(self.contains_sql(column))

    def contains_sql(self, column: str = "pickup_datetime") -> str:
        """Return the SQL equivalent of `contains`."""
        first = self.start.isoformat()
        last = self.last_instant.isoformat()
        return f"{column} >= TIMESTAMP_NTZ '{first}' AND {column} <= TIMESTAMP_NTZ '{last}'"

    def days(self) -> Column:
        """Return an array column of the calendar dates in the period."""
        return expr(
            f"sequence(DATE '{self.start.date()}', DATE '{self.last_instant.date()}')"
        )


# Pickups outside this period indicate an incorrect meter clock and are excluded from silver.
VALID_PICKUP_PERIOD = Period(
    datetime(2009, 1, 1), datetime(2025, 12, 31), end_included=True
)

# The standard reports end at 00:00 on 31 December; WHOLE_YEAR includes that entire day.
REPORT_YEAR = Period(datetime(2019, 1, 1), datetime(2019, 12, 31), end_included=True)
WHOLE_YEAR = Period.of_year(2019)

# Fixed UTC timestamp written by the predefined queries, so that reruns produce identical rows.
RUN_TIMESTAMP = datetime(2025, 10, 1)
