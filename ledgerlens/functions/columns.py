"""Column expressions used by the cleaning and modelling jobs.

Every function takes and returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and runs wherever the table is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import codes

# Leading / trailing runs of Unicode space separators (category Zs: the ASCII space,
# the no-break space and the other typographic spaces; tabs are not in it).
_LEADING_SPACES = r"\A\p{Zs}+"
_TRAILING_SPACES = r"\p{Zs}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c, mapping: dict, default: Column | None = None) -> Column:
    """Exact, case-sensitive lookup; values outside the mapping fall to ``default``
    (the input itself unless given), so unknown codes stay visible."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr.otherwise(c if default is None else default)


def coerce_numeric(c, dtype: str = "double") -> Column:
    """A number, or NULL when the text is not a decimal number (such as '?', 'NaN' or '1.5f')."""
    return F.when(~is_non_numeric(c), _col(c).try_cast(dtype))


def is_non_numeric(c) -> Column:
    """True when the value is NULL or does not read as a decimal number."""
    return _col(c).try_cast("decimal(38,10)").isNull()


def yymmdd_parts(c):
    """The YY, MM and DD parts of a packed integer date, as longs."""
    n = _col(c)
    return F.floor(n / 10000), F.floor(n / 100) % 100, n % 100


def parse_yymmdd(c, config: LedgerConfig = DEFAULT_CONFIG) -> Column:
    """Packed integer YYMMDD to a date; YY at or above the pivot is 19YY, else 20YY.

    An impossible date fails the job, as a corrupt date must not pass silently.
    """
    yy, mm, dd = yymmdd_parts(c)
    year = F.when(yy >= config.century_pivot, yy + 1900).otherwise(yy + 2000)
    return F.make_date(year.cast("int"), mm.cast("int"), dd.cast("int"))


def is_yymmdd(c, config: LedgerConfig = DEFAULT_CONFIG) -> Column:
    """True when ``parse_yymmdd`` gives a day of the calendar for the value, up to the year 9999."""
    yy, mm, dd = yymmdd_parts(c)
    month = F.when(mm.between(1, 12) & yy.between(0, 7999), F.make_date(
        (yy + F.when(yy >= config.century_pivot, 1900).otherwise(2000)).cast("int"), mm.cast("int"), F.lit(1)))
    return F.coalesce(dd.between(1, F.dayofmonth(F.last_day(month))), F.lit(False))


def packed_between(c, first: dt.date, last: dt.date) -> Column:
    """True for packed dates from ``first`` to ``last``, less than a century apart. They are
    compared as stored, so a scan can skip files and row groups outside."""
    low, high = (int(d.strftime("%y%m%d")) for d in (first, last))
    n = _col(c)
    return n.between(low, high) if low <= high else (n >= low) | (n <= high)


def decode_frequency(c) -> Column:
    return decode(c, codes.FREQUENCY_LABELS)


def decode_direction(c) -> Column:
    return decode(c, codes.DIRECTION_LABELS)


def decode_operation(c) -> Column:
    """Operation label; NULL is the bank's interest credit. Values are not trimmed."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(codes.OPERATION_NULL_LABEL)).otherwise(
        decode(c, codes.OPERATION_LABELS))


def trim_spaces(c) -> Column:
    """Strip leading and trailing Unicode space separators (no-break space included)."""
    return F.regexp_replace(F.regexp_replace(_col(c), _LEADING_SPACES, ""), _TRAILING_SPACES, "")


def blank_to_null(c) -> Column:
    return F.nullif(_col(c), F.lit(""))


def decode_purpose(c) -> Column:
    """Purpose label: blank becomes NULL, known codes get labels, others come back trimmed."""
    trimmed = F.nullif(trim_spaces(c), F.lit(""))
    return decode(trimmed, codes.PURPOSE_LABELS)


def birth_gender(c) -> Column:
    mm = F.floor(_col(c) / 100) % 100
    return F.when(mm > 12, F.lit("Female")).otherwise(F.lit("Male"))


def birth_date(c) -> Column:
    """Birth date from the birth number; women have 50 added to the month, year is 19YY."""
    yy, mm, dd = yymmdd_parts(c)
    month = F.when(mm > 12, mm - 50).otherwise(mm)
    return F.make_date((yy + 1900).cast("int"), month.cast("int"), dd.cast("int"))


def decode_birth_number(c) -> Column:
    """struct(gender, birth_date) from the birth number."""
    return F.struct(birth_gender(c).alias("gender"), birth_date(c).alias("birth_date"))


def signed_amount(direction, amount) -> Column:
    """Negative for debits; any other direction, unknown ones included, keeps its sign."""
    amount = _col(amount)
    return F.when(_col(direction) == F.lit(codes.DEBIT), -amount).otherwise(amount)


def years_between(start, end) -> Column:
    """Calendar years crossed, ignoring month and day."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def months_between_calendar(start, end) -> Column:
    """Calendar month boundaries crossed, ignoring the day."""
    s, e = _col(start), _col(end)
    return (12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def calendar_diff(unit: str, start, end) -> Column:
    """Calendar ``year`` or ``month`` boundaries crossed from start to end, ignoring days."""
    if unit == "year":
        return years_between(start, end)
    if unit == "month":
        return months_between_calendar(start, end)
    raise ValueError("unit must be 'year' or 'month'")


def age_band_code(age) -> Column:
    a = _col(age)
    return (F.when(a < 30, "UNDER_30").when(a < 45, "30_44").when(a < 60, "45_59")
            .otherwise("60_PLUS"))


def risk_segment_code(months_inactive, declining, config: LedgerConfig = DEFAULT_CONFIG) -> Column:
    """DORMANT after long silence, WARNING after a shorter one or a falling balance.

    A NULL condition counts as not met, so an account that never posted is ACTIVE.
    """
    m, d = _col(months_inactive), _col(declining)
    return (F.when(m >= config.dormant_months, "DORMANT")
            .when((m >= config.warning_months) | d, "WARNING")
            .otherwise("ACTIVE"))


def balance_tier_code(balance, config: LedgerConfig = DEFAULT_CONFIG) -> Column:
    b = _col(balance)
    return (F.when(b >= config.tier_very_high, "VERY_HIGH").when(b >= config.tier_high, "HIGH")
            .when(b >= config.tier_medium, "MEDIUM").otherwise("LOW"))


def risk_reason_code(months_inactive, declining, config: LedgerConfig = DEFAULT_CONFIG) -> Column:
    m, d = _col(months_inactive), _col(declining)
    return (F.when(m >= config.warning_months, "STOPPED").when(d, "DECLINING")
            .otherwise("NONE"))


def label_for(code_col, pairs) -> Column:
    """Report label of a code column."""
    return decode(code_col, dict(pairs), default=F.lit(None).cast("string"))


def is_at_risk(segment_code) -> Column:
    return _col(segment_code).isin(*codes.AT_RISK_CODES)


def round_half_away(c, places: int = 0) -> Column:
    """Round half away from zero; give it a decimal so that ties are exact."""
    return F.round(_col(c), places).cast("double")


def ratio_half_away(part, whole, places: int = 0) -> Column:
    """part / whole for integers from 0 on, rounded once, half away from zero; NULL when whole is 0."""
    part, whole = _col(part).cast("decimal(30,0)"), F.nullif(_col(whole).cast("decimal(30,0)"), F.lit(0))
    return F.call_function("div", part * (2 * 10 ** places) + whole, whole * 2).cast("double") / 10 ** places


def pct(part, whole) -> Column:
    """100 × part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))
