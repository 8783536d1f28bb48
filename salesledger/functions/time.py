"""Window and ordering expressions.

Windows are computed on epoch milliseconds rather than with date_trunc, so
they are aligned to the epoch whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesledger.config import DEFAULT

# Arrival keys pack (partition, offset, pos) into one DECIMAL(38,0) number:
# partition < 2^31, offset < 2^63 and pos < 2^31 give a key below 2^125 < 10^38.
# A numeric key keeps max_by in a hash aggregate.
_POS_SPAN = 1 << 31
_OFFSET_SPAN = 1 << 63


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def window_start(ts: Column, window_ms: int = DEFAULT.window_ms) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + size) holding ts."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(window_ms)))


def window_end(start: Column, window_ms: int = DEFAULT.window_ms) -> Column:
    return start + F.expr(f"INTERVAL {window_ms} MILLISECONDS")


def utc_date(ts: Column) -> Column:
    """The calendar day in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))


def add_ms(ts: Column, ms: int) -> Column:
    return ts + F.expr(f"INTERVAL {ms} MILLISECONDS")


def arrival_key(partition: Column, offset: Column, pos: Column) -> Column:
    """Processing order of an item as one orderable DECIMAL(38,0) number."""
    big = "decimal(38,0)"
    return (
        (partition.cast(big) * F.lit(str(_OFFSET_SPAN)).cast(big) + offset.cast(big))
        * F.lit(str(_POS_SPAN)).cast(big)
        + pos.cast(big)
    ).cast(big)


def submission_key(seq: Column, pos: Column) -> Column:
    """Processing order of an item of a submission: (seq, pos) as DECIMAL(38,0)."""
    big = "decimal(38,0)"
    return (seq.cast(big) * F.lit(str(_POS_SPAN)).cast(big) + pos.cast(big)).cast(big)


_DAY_MS = 86_400_000


def _from(ms: Column, step: int) -> Column:
    """The first multiple of ``step`` at or after ``ms``."""
    return ms + F.pmod(-ms, F.lit(step))


def blocks_of(start: Column) -> Column:
    """The two time blocks that a window starting at ``start`` belongs to: its own and its day's."""
    ms = F.unix_millis(start)
    return F.array(ms * 2, (ms - F.pmod(ms, F.lit(_DAY_MS))) * 2 + 1)


def blocks_between(first: Column, last: Column, window_ms: int = DEFAULT.window_ms) -> Column:
    """The blocks that together hold each window starting from ``first`` to ``last``, both inclusive, exactly once.

    Whole days are one block each; only the windows at both ends stand for themselves.
    A long range is thus found by few equal keys, in place of a comparison with every window.
    """
    us = F.unix_micros(first)
    low = F.unix_millis(F.timestamp_micros(us + F.pmod(-us, F.lit(1000))))
    high = F.unix_millis(last) + 1

    def steps(a: Column, b: Column, step: int) -> Column:
        start = _from(a, step)
        return F.when(start < b, F.sequence(start, b - 1, F.lit(step).cast("long"))).otherwise(F.array().cast("array<bigint>"))

    from_day, to_day = _from(low, _DAY_MS), high - F.pmod(high, F.lit(_DAY_MS))
    windows = F.when(
        from_day < to_day, F.concat(steps(low, from_day, window_ms), steps(to_day, high, window_ms))
    ).otherwise(steps(low, high, window_ms))
    return F.concat(
        F.transform(windows, lambda w: w * 2), F.transform(steps(from_day, to_day, _DAY_MS), lambda d: d * 2 + 1)
    )
