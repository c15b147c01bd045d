"""Column expressions for policy transactions: dates, stamps and keys.

Dates are always year first. The delimiter is '-' when present, else '/'.
Empty text, 'Invalid date' and anything that is not exactly three parts is
*missing*. A two-character year gains '20'; a one-character month or day
gains '0'. Then a year other than four characters starting '20', any other
part length, or an impossible date is *invalid*. Nothing is trimmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import before_last

MISSING = "missing"
INVALID = "invalid"
OK = "ok"

# Transaction types and the statuses the rules test.
NEW_BUSINESS = "new business"
RENEWAL = "renewal"
ENDORSEMENT = "endorsement"
CANCELLATION = "cancellation"
ISSUED = "issued"
BOUND = "bound"
CREATED = "created"
DECLINED = "declined"
DELETED = "deleted"
CANCELLED = "cancelled"

DATE_COLUMNS = (
    "effDate", "expDate", "transEffDate", "createdEffDate", "origCrEffDate",
    "endorseEffDate", "cancelEffDate",
)

STAMP_FIRST_YEAR = 2010
STAMP_LAST_YEAR = 2030
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
STAMP_MIN = int((dt.datetime(STAMP_FIRST_YEAR, 1, 1, tzinfo=dt.timezone.utc) - _EPOCH).total_seconds())
STAMP_END = int((dt.datetime(STAMP_LAST_YEAR + 1, 1, 1, tzinfo=dt.timezone.utc) - _EPOCH).total_seconds())


# A year-first date: a two-digit or 20xx year, then a one- or two-digit
# month and day, split by one delimiter used twice. Text holding '-' can only
# match with '-', so this agrees with choosing '-' when present, else '/'.
_DATE_SHAPE = r"^(20[0-9]{2}|[0-9]{2})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"


def is_missing_date(raw: Column) -> Column:
    """No date at all: null, empty, 'Invalid date', or not exactly three parts."""
    delim = F.when(raw.contains("-"), F.lit("-")).otherwise(F.lit("/"))
    return raw.isNull() | raw.isin("", "Invalid date") | (F.size(F.split(raw, delim, -1)) != 3)


def parsed_date(raw: Column) -> Column:
    """The calendar date of a well-shaped text, NULL for any other text."""
    y = F.regexp_extract(raw, _DATE_SHAPE, 1)
    m = F.regexp_extract(raw, _DATE_SHAPE, 3)
    d = F.regexp_extract(raw, _DATE_SHAPE, 4)
    text = F.concat_ws("-", F.lpad(y, 4, "20"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(y != "", F.try_to_date(text, "yyyy-MM-dd"))


def date_state(raw: Column) -> Column:
    """'missing', 'invalid' or 'ok' for a raw date text."""
    return (
        F.when(is_missing_date(raw), F.lit(MISSING))
        .when(parsed_date(raw).isNotNull(), F.lit(OK))
        .otherwise(F.lit(INVALID))
    )


def date_value(raw: Column) -> Column:
    """The cleaned date, NULL unless the text is an ok date."""
    return F.when(~is_missing_date(raw), parsed_date(raw))


def stamp_seconds(raw: Column) -> Column:
    """Epoch seconds of an optionally signed decimal integer; NULL otherwise."""
    return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("bigint"))


def stamp_state(raw: Column) -> Column:
    """'ok' for integer epoch seconds in UTC years 2010 to 2030, else 'invalid'."""
    secs = stamp_seconds(raw)
    ok = secs.isNotNull() & (secs >= STAMP_MIN) & (secs < STAMP_END)
    return F.when(ok, F.lit(OK)).otherwise(F.lit(INVALID))


def stamp_value(raw: Column) -> Column:
    return F.when(stamp_state(raw) == OK, F.timestamp_seconds(stamp_seconds(raw)))


def policy_base(policy_num: Column) -> Column:
    """Policy number up to, not including, its last '-'; '' without one."""
    return before_last(policy_num, "-")


def quote_suffix(quote_number: Column) -> Column:
    """Part two of an exactly two-part quote number, else ''."""
    parts = F.split(F.coalesce(quote_number, F.lit("")), "-", -1)
    return F.when(F.size(parts) == 2, F.get(parts, 1)).otherwise(F.lit(""))


def format_date(d: Column) -> Column:
    """``yyyy-MM-dd`` or 'N/A' when missing."""
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit("N/A"))


def format_stamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (session zone, UTC in these jobs) or 'N/A'."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("N/A"))


def first_field(text: Column) -> Column:
    """An id list entry: the text before its first ',' (the whole value if none)."""
    return F.substring_index(text, ",", 1)
