"""SQL expressions for timestamps and epoch-aligned windows, all independent of the session time zone."""

from signalyard.functions.columns import case_when
from signalyard.functions.loose_json import DIGITS

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

ALERT_WINDOW_MS = MINUTE_MS
FEATURE_WINDOW_MS = 5 * MINUTE_MS
GRACE_MS = MINUTE_MS

# Epoch values above this threshold are treated as nanoseconds, all others as milliseconds.
EPOCH_NANOS_THRESHOLD = 10**15
ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"


def infer_epoch_unit(epoch: str) -> str:
    """Infer the unit of an epoch value, assuming it falls between the years 1973 and 5000."""
    upper_bounds = {"seconds": 10**11, "millis": 10**14, "micros": 10**17}
    return case_when(
        ((unit, f"{epoch} < {bound}") for unit, bound in upper_bounds.items()), "nanos"
    )


def parse_timestamp(text: str, infer_units: bool = False) -> str:
    """Parse an ISO 8601 timestamp with a zone offset, or an epoch value. Any other input yields null.

    Epoch values are read as milliseconds or nanoseconds, so seconds and microseconds resolve to 1970 unless
    ``infer_units`` is set.
    """
    epoch = f"try_cast({text} AS BIGINT)"
    if infer_units:
        micros = f"""CASE {infer_epoch_unit(epoch)} WHEN 'seconds' THEN {epoch} * 1000000 WHEN 'millis' THEN {epoch} * 1000
                     WHEN 'micros' THEN {epoch} ELSE {epoch} DIV 1000 END"""
    else:
        micros = (
            f"IF({epoch} > {EPOCH_NANOS_THRESHOLD}, {epoch} DIV 1000, {epoch} * 1000)"
        )
    return f"""CASE
        WHEN {text} RLIKE r'{ISO_INSTANT}' THEN try_cast({text} AS TIMESTAMP_LTZ)
        WHEN {text} RLIKE r'{DIGITS}' THEN timestamp_micros({micros})
    END"""


def floor_to(number: str, step: int | str) -> str:
    """Round an integer down (towards negative infinity) to a multiple of ``step``."""
    return f"(({number}) - pmod({number}, {step}))"


def truncate_timestamp(timestamp: str, window_ms: int) -> str:
    """Truncate a timestamp to the start of its epoch-aligned window of length ``window_ms``."""
    return f"timestamp_millis({floor_to(f'unix_millis({timestamp})', window_ms)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-01-31T08:05:09.000120Z``."""
    micros = f"pmod(unix_micros({timestamp}), {DAY_MS * 1000})"
    time_parts = f"{micros} DIV 3600000000, {micros} DIV 60000000 % 60, {micros} DIV 1000000 % 60, {micros} % 1000000"
    return f"format_string('%sT%02d:%02d:%02d.%06dZ', CAST({utc_date(timestamp)} AS STRING), {time_parts})"
