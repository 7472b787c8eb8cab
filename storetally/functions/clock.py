"""Date and time helpers for local business time, independent of the session and system time zones.

An *hour index* (the ``slot`` column) counts wall-clock hours since 1970-01-01 00:00, which allows hour arithmetic
across day boundaries.
"""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from storetally.functions.columns import as_column

DEFAULT_ZONE = "Asia/Kolkata"

Day = date | str


def utc_timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``dt`` is assumed to be in UTC already."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def load_timestamp() -> Column:
    """Return the current UTC time as a literal, fixed when the plan is built so that task retries are deterministic."""
    return utc_timestamp_literal(datetime.now(UTC))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds between two ``timestamp_ntz`` values.

    Avoids ``timestamp_diff``, which would convert them using the session time zone.
    """
    return (as_column(end) - as_column(start)).cast("bigint")


def to_local_epoch_seconds(timestamp: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert a UTC timestamp to wall-clock seconds since 1970-01-01 00:00 in ``zone``, rounded down."""
    # Measuring from year 1 keeps the difference positive, so truncation always rounds down.
    origin = datetime.min.replace(tzinfo=UTC)
    timestamp_ltz = F.timestamp_seconds(
        seconds_between(utc_timestamp_literal(origin), timestamp)
        + int(origin.timestamp())
    )
    # Much faster than convert_timezone, which looks up both time zones for every row.
    return F.unix_seconds(F.from_utc_timestamp(timestamp_ltz, zone))


def to_local_hour_index(timestamp: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert a UTC timestamp to a local hour index. An hour repeated by a DST change maps to a single index."""
    return F.floor(to_local_epoch_seconds(timestamp, zone) / 3600)


def make_hour_index(day: Column | str, hour: Column | str) -> Column:
    """Build an hour index from a local date and hour."""
    return F.unix_date(day).cast("bigint") * 24 + as_column(hour)


def hour_index_to_date(hour_index: Column | str) -> Column:
    """Extract the local date from an hour index."""
    return F.date_from_unix_date(F.floor(as_column(hour_index) / 24).cast("int"))


def hour_index_to_hour(hour_index: Column | str) -> Column:
    """Extract the local hour (0 to 23) from an hour index."""
    return F.pmod(as_column(hour_index), F.lit(24)).cast("int")


def to_local_date(timestamp: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert a UTC timestamp to a local date."""
    return hour_index_to_date(to_local_hour_index(timestamp, zone))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def explode_hours() -> Column:
    """Generate one row per hour from 0 to 23."""
    return F.explode(F.sequence(F.lit(0), F.lit(23)))


def parse_day(value: Day | None) -> date:
    """Parse ``YYYY-MM-DD``, ignoring any time suffix starting with ``T``. Raise ``ValueError`` for invalid dates."""
    text = value.isoformat() if isinstance(value, date) else value
    if not isinstance(text, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?", text
    ):
        raise ValueError(f"Expected a date as YYYY-MM-DD, got {value!r}.")
    try:
        return date.fromisoformat(text.partition("T")[0])
    except ValueError as error:
        raise ValueError(f"{value!r} is not a day of the calendar.") from error


def resolve_business_date(today: Day | None, zone: str = DEFAULT_ZONE) -> date:
    """Return ``today`` as a date, defaulting to the current date in ``zone``."""
    return datetime.now(ZoneInfo(zone)).date() if today is None else parse_day(today)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of local dates from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The range starts on {self.start}, after its end on {self.end}."
            )

    @classmethod
    def parse(cls, start: Day | None, end: Day | None) -> "DayRange":
        """Parse and validate user-supplied start and end dates."""
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def from_text(cls, text: str) -> "DayRange":
        """Parse a range in ``start..end`` format."""
        start, _, end = text.partition("..")
        return cls.parse(start, end)

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def each_day(self) -> Column:
        """Generate one row per date in the range."""
        return F.explode(F.sequence(F.lit(self.start), F.lit(self.end)))

    def covers(self, day: Column | str) -> Column:
        """Check whether a local date falls within the range."""
        return as_column(day).between(F.lit(self.start), F.lit(self.end))

    def covers_instant(
        self, timestamp: Column | str, zone: str = DEFAULT_ZONE
    ) -> Column:
        """Check whether a UTC timestamp falls within the range, using literal bounds to allow predicate pushdown."""
        lower_bound, upper_bound = (
            utc_timestamp_literal(datetime.combine(day, time(), ZoneInfo(zone)))
            for day in (self.start, self.end + timedelta(days=1))
        )
        return (as_column(timestamp) >= lower_bound) & (
            as_column(timestamp) < upper_bound
        )
