"""Date and time expressions that don't depend on the session time zone.

All timestamps in this library are UTC and typed ``timestamp_ntz``. Several built-ins, such as
``timestampdiff`` and ``date_trunc``, convert through the session time zone and give incorrect
results around daylight-saving transitions, so differences are computed as intervals instead.
"""

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

SECONDS_PER_DAY = 86_400


def parse_iso_date(text: str) -> str:
    """Parse a date formatted exactly like ``2023-01-31``; any other input yields null."""
    return rf"try_cast(regexp_extract({text}, r'\A({_DATE_PATTERN})\z') AS DATE)"


def parse_short_date(text: str) -> str:
    """Parse a date in 2000-2099 formatted exactly like ``230131``; any other input yields null."""
    return parse_iso_date(
        f"concat('20', left({text}, 2), '-', substr({text}, 3, 2), '-', substr({text}, 5))"
    )


def parse_iso_timestamp(text: str) -> str:
    """Parse a timestamp formatted exactly like ``2023-01-31T08:00:00Z``; otherwise null."""
    pattern = rf"\A({_DATE_PATTERN}T\d\d:\d\d:\d\d)Z\z"
    return f"try_cast(regexp_extract({text}, r'{pattern}') AS TIMESTAMP_NTZ)"


def seconds_between(start: str, end: str) -> str:
    """Compute the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def to_microseconds(timestamp: str) -> str:
    """Convert a timestamp to epoch microseconds, which are much cheaper to subtract at scale."""
    return f"bigint({seconds_between(_EPOCH, timestamp)} * 1000000)"


def within_seconds(left: str, right: str, seconds: int) -> str:
    """Build a predicate that two timestamps are at most ``seconds`` apart, in either order."""
    return f"abs({left} - {right}) <= INTERVAL '{seconds}' SECOND"


def time_bucket(timestamp: str, seconds: int, shift: str = "0") -> str:
    """Compute the index of the ``seconds``-wide bucket for ``timestamp`` plus ``shift`` seconds."""
    return f"floor((CAST({timestamp} - {_EPOCH} AS BIGINT) + {shift}) / {seconds})"
