"""The services and months that a job covers."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, format_string, lit

from tripmart.schemas import MONTH_COLUMNS, Service, select_services
from tripmart.sources.literals import literal_table

BACKFILL_YEARS = range(2015, 2026)
ALL_MONTHS = range(1, 13)
PUBLISHER_URL = "https://trips.example/trip-data"

_FILE_NAME = "%s_tripdata_%04d-%02d.parquet"


@dataclass(frozen=True)
class FileMonth:
    """One month of one service, the unit in which trips are published and loaded."""

    service: Service
    year: int
    month: int

    @property
    def number(self) -> int:
        return self.year * 100 + self.month

    @property
    def file_name(self) -> str:
        return _FILE_NAME % (self.service.name, self.year, self.month)


@dataclass(frozen=True)
class MonthGrid:
    """A cross product of services and months, which bounds the size of every control table."""

    services: tuple[Service, ...]
    year_months: tuple[tuple[int, int], ...]

    @classmethod
    def of(
        cls,
        services: Iterable[str] = (),
        years: Iterable[int] = BACKFILL_YEARS,
        months: Iterable[int] = ALL_MONTHS,
        pairs: Iterable[tuple[int, int]] = (),
    ) -> "MonthGrid":
        """Build a grid from (year, month) ``pairs`` if given, else from ``years`` x ``months``."""
        year_months = sorted(set(pairs) or set(product(years, months)))
        for year, month in year_months:
            if not (1 <= year <= 9999 and month in ALL_MONTHS):
                raise ValueError(f"{year}-{month} is no month")
        return cls(select_services(services), tuple(year_months))

    @property
    def size(self) -> int:
        return len(self.services) * len(self.year_months)

    def __iter__(self) -> Iterator[FileMonth]:
        for service, (year, month) in product(self.services, self.year_months):
            yield FileMonth(service, year, month)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``service_type``, ``year`` and ``month``."""
        rows = [(entry.service.name, entry.year, entry.month) for entry in self]
        return literal_table(spark, MONTH_COLUMNS, rows)


# Both services from 2015 to 2025: 264 monthly files.
BACKFILL = MonthGrid.of()


def in_file_months(months: Iterable[FileMonth]) -> Column:
    """Build a filter on the given file months that supports Parquet predicate pushdown."""
    months_by_year = defaultdict(list)
    for month in months:
        months_by_year[month.service.name, month.year].append(str(month.month))
    predicates = (
        f"(year = {year} AND service_type = '{service}' AND month IN ({', '.join(month_numbers)}))"
        for (service, year), month_numbers in months_by_year.items()
    )
    return expr(" OR ".join(predicates) or "false")


def file_name() -> Column:
    """Return an expression for the monthly file name of a grid row."""
    return format_string(_FILE_NAME, "service_type", "year", "month")


def file_url(base_url: str = PUBLISHER_URL) -> Column:
    """Return an expression for the monthly file URL of a grid row."""
    return concat(lit(f"{base_url}/"), file_name())
