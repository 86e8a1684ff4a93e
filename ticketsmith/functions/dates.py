"""Free-form export dates to ISO-8601 UTC text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, ustrip

DEFAULT_CREATED_AT = "2026-01-01T00:00:00+00:00"

# ISO date, optionally with a time joined by 'T' or a space, optional seconds,
# fraction and a 'Z' or +hh:mm offset.
_ISO = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"
_DAY_MON = r"^\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}$"


def parse_export_timestamp(c) -> Column:
    """The instant a free-form export date names, or null when it names none.

    Accepted: ISO-8601 (naive times are UTC), MM/dd/yyyy and 'dd Mon yyyy HH:mm'.
    Impossible dates such as 2026-02-30 are null.
    """
    s = ustrip(col_of(c))
    # Every text gets a zone, so that the session's own never counts; with a zone, seconds are needed too.
    full = F.regexp_replace(s, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    iso = (F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
           .when(s.rlike(r"[T ].*(Z|[+-]\d{2}:\d{2})$"), full).otherwise(F.concat(full, F.lit("Z"))))
    utc = F.concat(s, F.lit(" +0000"))
    return (
        F.when(s.rlike(_ISO), F.try_to_timestamp(iso))
        .when(s.rlike(_US_DATE), F.try_to_timestamp(utc, F.lit("MM/dd/yyyy xx")))
        .when(s.rlike(_DAY_MON), F.try_to_timestamp(utc, F.lit("dd MMM yyyy HH:mm xx")))
    )


def iso_utc_text(ts) -> Column:
    """yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00 of a timestamp, whatever the session's time zone."""
    instant = F.unix_micros(col_of(ts))
    second = F.floor(instant / 1_000_000)
    micros = F.pmod(instant, F.lit(1_000_000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(second / 86_400).cast("int"))
    of_day = F.pmod(second, F.lit(86_400)).cast("int")
    clock = F.format_string("T%02d:%02d:%02d", F.floor(of_day / 3600).cast("int"),
                            F.floor(of_day % 3600 / 60).cast("int"), of_day % 60)
    frac = F.when(micros == 0, F.lit("")).otherwise(F.format_string(".%06d", micros))
    return F.when(instant.isNotNull(), F.concat(day.cast("string"), clock, frac, F.lit("+00:00")))


def normalize_timestamp(c, default: str = DEFAULT_CREATED_AT) -> Column:
    """ISO-8601 UTC text of a free-form date, or ``default`` when it does not parse."""
    ts = parse_export_timestamp(c)
    return F.when(ts.isNull(), F.lit(default)).otherwise(iso_utc_text(ts))
