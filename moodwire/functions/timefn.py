"""Time expressions that are UTC whatever the session time zone.

They work on epoch numbers rather than on `date_trunc`/`to_date`, whose result
depends on `spark.sql.session.timeZone`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.config import BATCH_SECONDS


#: Timestamps count microseconds in 64 bits.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000 - 1000


def default_status_time() -> Column:
    """The status_time column default, 1970-01-01 00:00:01 UTC."""
    return F.timestamp_seconds(F.lit(1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division (Spark's `div` truncates toward zero)."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def seconds_from_ms(ms: Column | str) -> Column:
    """floor(ms / 1000) as BIGINT."""
    ms = _col(ms).cast("bigint")
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint")


def possible_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as BIGINT; null for text or numbers that no
    timestamp can hold, so that one odd row never fails a job."""
    ms = _col(ms).try_cast("bigint")
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), ms)


def status_time(ms: Column | str) -> Column:
    """Event time from epoch milliseconds, dropping the fraction of a second;
    null if it is out of range."""
    return F.timestamp_seconds(seconds_from_ms(possible_ms(ms)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(86400))) / F.lit(86400)).cast("int"))


def hour_start_seconds(ts: Column | str) -> Column:
    secs = F.unix_seconds(_col(ts))
    return secs - F.pmod(secs, F.lit(3600))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(hour_start_seconds(ts))


def hour_epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of the start of the UTC hour holding an instant."""
    return (hour_start_seconds(ts) * F.lit(1000)).cast("bigint")


def interval_end(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """End of the epoch-aligned interval of `seconds` that holds an instant;
    an instant on a boundary starts a new interval."""
    ms = F.unix_millis(_col(ts))
    start = (ms - F.pmod(ms, F.lit(seconds * 1000))) / F.lit(1000)
    return F.timestamp_seconds((start + F.lit(seconds)).cast("bigint"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from `earlier` to `later`, truncated toward zero."""
    return ((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000)).cast("bigint")
