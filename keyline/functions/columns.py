"""Column functions: card masking, amounts, currency, text, time parsing.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF. Functions that can fail on bad input
(casts, division, date parsing) use the ``try_`` forms so that one bad record
yields null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_DAY = 86_400_000

# Conversion rates from the retail beer example: foreign amounts are divided
# by these to give dollars.
CURRENCY_RATES = {"EURO": 1.09, "POUNDS": 1.2929}
DOMESTIC_CURRENCY = "DOLLARS"

# Rating bands of the user-profile sentence: below 2.5 is Poor, 2.5 to 4.2
# inclusive is Good, anything higher is Excellent.
RATING_BANDS = [(None, 2.5, "Poor"), (2.5, 4.2, "Good")]
RATING_TOP_BAND = "Excellent"

# Creation-time text of catalogue messages, e.g. 'Mar 2, 2026, 4:08:11 PM'.
CATALOGUE_TIME_PATTERN = "MMM d, yyyy, h:mm:ss a"

# ISO-8601 UTC instants as the vital and turbine topics send them.
ISO_UTC_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_card(card: str | Column) -> Column:
    """'xxxx-xxxx-xxxx-' plus the fourth dash-separated group, else 'xxxx'.

    Trailing dashes are dropped before splitting, as a string split that
    discards trailing empty parts would do. A null card stays null; callers
    quarantine those rows first.
    """
    parts = F.split(F.regexp_replace(col(card), "-+$", ""), "-")
    return (F.when(col(card).isNull(), F.lit(None).cast("string"))
            .when(F.size(parts) < 4, F.lit("xxxx"))
            .otherwise(F.concat(F.lit("xxxx-xxxx-xxxx-"), F.get(parts, 3))))


def purchase_total(price: str | Column, quantity: str | Column) -> Column:
    return col(price) * col(quantity)


def reward_points(total: Column) -> Column:
    """Points are the purchase total truncated toward zero, as a 64-bit integer."""
    return total.try_cast("bigint")


def convert_to_dollars(amount: str | Column, currency: str | Column,
                       rates: dict[str, float] | None = None) -> Column:
    """Divide foreign amounts by their rate and round half-even to two places.

    Rounding is on the double's exact binary value, as a ``###.##`` decimal
    formatter does (2.675 is stored just below 2.675, so it gives 2.67).
    ``round``/``bround`` and decimal casts start from the shortest decimal text
    of the double instead, which differs on such near-ties.
    """
    rates = rates or CURRENCY_RATES
    out = F.lit(None).cast("double")
    for name, rate in rates.items():
        text = F.call_function("format_number", col(amount) / F.lit(rate), F.lit("###.##"))
        out = F.when(col(currency) == name, text.try_cast("double")).otherwise(out)
    return F.when(col(currency) == DOMESTIC_CURRENCY, col(amount)).otherwise(out)


def rating_band(rating: str | Column) -> Column:
    expr = None
    for low, high, label in RATING_BANDS:
        cond = col(rating) < high if low is None else col(rating).between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(col(rating).isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(RATING_TOP_BAND))


def parse_iso_utc(text: str | Column) -> Column:
    """ISO-8601 UTC text ('Z' or '+00:00', optional fraction) to a timestamp."""
    t = col(text)
    return F.when(t.rlike(ISO_UTC_REGEX), t.try_cast("timestamp"))


def parse_catalogue_time(text: str | Column) -> Column:
    """'MMM d, yyyy, h:mm:ss a' in UTC; a narrow no-break space may precede AM/PM."""
    cleaned = F.regexp_replace(col(text), "\u202f", " ")
    return F.try_to_timestamp(cleaned, F.lit(CATALOGUE_TIME_PATTERN))


def epoch_millis(ts: str | Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(col(ts))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    diff = F.unix_millis(col(end)) - F.unix_millis(col(start))
    return F.when(diff >= 0, F.floor(diff / MILLIS_PER_DAY)).otherwise(
        -F.floor(-diff / MILLIS_PER_DAY)).cast("bigint")


def long_to_big_endian(value: str | Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(col(value).cast("bigint")), 16, "0"))


def bucket_of(ts: str | Column, width_seconds: float) -> Column:
    """Index of the epoch-aligned time bucket of the given width."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(int(width_seconds * MICROS_PER_SECOND)))


def first_tick_after(ts: str | Column, every_seconds: int) -> Column:
    """The first epoch-aligned multiple of ``every`` strictly after ``ts``."""
    step = int(every_seconds * MICROS_PER_SECOND)
    return F.timestamp_micros((F.floor(F.unix_micros(col(ts)) / step) + 1) * step)
