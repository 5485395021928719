"""Parsing of score cells and recorded dates, rounding, and recency blends."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.functions.text import _col, is_blank_or_missing, strip_ws

# A score cell is numeric when, stripped, it is an optional minus sign, ASCII
# digits and optional decimals ("7", "-1", "8.5", "007"). "1e1", "inf",
# "10/10" and "7d" are junk. No range check: 0 and 11 are numbers.
NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# The only accepted layout of a recorded date.
RECORDED_LAYOUT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_score(c) -> Column:
    """Double value of a numeric score cell, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER), s.cast("double"))


def cell_kind(c) -> Column:
    """'numeric', 'missing' or 'junk' for a score cell."""
    s = strip_ws(c)
    return (
        F.when(is_blank_or_missing(s), F.lit("missing"))
        .when(s.rlike(NUMBER), F.lit("numeric"))
        .otherwise(F.lit("junk"))
    )


def parse_recorded(c) -> Column:
    """Zone-less timestamp of a 'yyyy-MM-dd HH:mm:ss' date, else null.

    Other layouts (MM/dd/yyyy, free text) and impossible dates give null.
    """
    s = strip_ws(c)
    return F.when(s.rlike(RECORDED_LAYOUT), s.try_cast("timestamp_ntz"))


def half_even(c, places: int) -> Column:
    """Round to `places` decimals, exact halves to even.

    The value is first rounded to 6 decimals after scaling, so binary noise
    such as 5.999999999999999 does not decide which way a half goes.
    """
    scale = 10.0**places
    return F.bround(F.round(_col(c) * scale, 6), 0) / scale


def blend(n: Column, total: Column, last: Column, w_last: float = 0.7, w_prev: float = 0.3) -> Column:
    """Recency blend from (count, sum, last value).

    One value gives itself; otherwise w_last * last + w_prev * mean(earlier).
    The weights are used as given (not normalized).
    """
    earlier = (total - last) / F.when(n > 1, n - 1)
    return F.when(n == 1, last).otherwise(F.lit(w_last) * last + F.lit(w_prev) * earlier)


def normalized_blend(n: Column, total: Column, last: Column, w_last: float = 0.7, w_prev: float = 0.3) -> Column:
    """Recency blend with weights divided by their sum; a zero sum gives the mean."""
    s = w_last + w_prev
    if s == 0:
        return total / n
    return blend(n, total, last, w_last / s, w_prev / s)


def blend_or_mean(n: Column, total: Column, last: Column, w_last=0.7, w_prev=0.3) -> Column:
    """Recency blend from (count, sum, last value); equal weights give the plain mean. Weights may be columns."""
    return F.when(F.lit(w_last) == F.lit(w_prev), total / n).otherwise(blend(n, total, last, w_last, w_prev))


# Order-preserving keys for "latest" picks. max_by over a decimal key runs as
# a hash aggregate (a struct key forces a sort-based aggregate). Times are
# microseconds since 1970 shifted by 3e17 (covers years 0001-9999); a missing
# time takes the value after every real time, so it sorts last. The arrival
# sequence, shifted by 2^63 to be non-negative, breaks ties.
_TIME_SHIFT = 300_000_000_000_000_000
_TIME_MISSING = 2 * _TIME_SHIFT + 1
_SEQ_SHIFT = 2**63
_SEQ_SPAN = 10**20


def _dec(n: int) -> Column:
    return F.lit(str(n)).cast("decimal(38,0)")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def time_then_seq_key(ts, seq, newest_first: bool = False) -> Column:
    """decimal(38,0) key ordering rows by time (ascending, or descending with
    `newest_first`), missing times last, then by ascending sequence."""
    micros = epoch_micros(ts).cast("decimal(38,0)")
    shifted = (-micros if newest_first else micros) + _dec(_TIME_SHIFT)
    t = F.when(_col(ts).isNull(), _dec(_TIME_MISSING)).otherwise(shifted)
    s = _col(seq).cast("decimal(38,0)") + _dec(_SEQ_SHIFT)
    return (t * _dec(_SEQ_SPAN) + s).cast("decimal(38,0)")
