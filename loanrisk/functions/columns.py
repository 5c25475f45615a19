"""Column expressions shared by the jobs: encodings, scaling, dates and keys.

All are built from Spark's built-in functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric code of each origination channel: retail, correspondent, broker.
# Any other text (lower case, blank, padded, unknown) has no code.
CHANNEL_CODES = {"R": 0.1, "C": 0.2, "B": 0.3}

# Scaled feature name -> (origination column, divisor). Each feature is the raw
# value divided by the divisor, with no centring or clipping.
FEATURE_DIVISORS = {
    "intrate": ("original_interest_rate", 7.75),
    "loanamt": ("original_upb", 1402000.0),
    "loan2val": ("original_loan_to_value", 97.0),
    "numborrowers": ("number_of_borrowers", 6.0),
    "creditscore": ("borrower_credit_score_at_origination", 842.0),
    "debt2income": ("original_debt_to_income_ratio", 64.0),
}

# Divisor of the per-loan foreclosure cost total.
COST_DIVISOR = 272610.0

# Years start at 0001.
MONTH_YEAR = r"^(0[1-9]|1[0-2])/(?!0000)[0-9]{4}\z"
MONTH_DAY_YEAR = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
MONTH_NAME = r"^[A-Za-z]{3} [0-9]{2}, (?!0000)[0-9]{4}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_channel(channel: str | Column, codes: dict[str, float] = CHANNEL_CODES) -> Column:
    """Channel code as a double; exact text match, anything else NULL."""
    channel = col_of(channel)
    expr = None
    for value, code in codes.items():
        expr = (F.when if expr is None else expr.when)(channel == F.lit(value), F.lit(code))
    return expr.cast("double")


def scaled(value: str | Column, divisor: float) -> Column:
    """`value / divisor` in double precision; NULL stays NULL."""
    return col_of(value).cast("double") / F.lit(float(divisor))


def scaled_feature(feature: str) -> Column:
    source, divisor = FEATURE_DIVISORS[feature]
    return scaled(source, divisor).alias(feature)


def parse_month_year(text: str | Column) -> Column:
    """'MM/YYYY' to the first day of that month; any other text gives NULL."""
    text = col_of(text)
    return F.when(text.rlike(MONTH_YEAR), F.try_to_date(text, "MM/yyyy"))


def parse_month_day_year(text: str | Column) -> Column:
    """'MM/DD/YYYY' (a real calendar date) to a date; any other text gives NULL."""
    text = col_of(text)
    return F.when(text.rlike(MONTH_DAY_YEAR), F.try_to_date(text, "MM/dd/yyyy"))


def parse_day_month_year(text: str | Column) -> Column:
    """'DD/MM/YYYY' (a real calendar date) to a date; any other text gives NULL."""
    text = col_of(text)
    return F.when(text.rlike(MONTH_DAY_YEAR), F.try_to_date(text, "dd/MM/yyyy"))


def parse_month_name(text: str | Column) -> Column:
    """'Sep 25, 1984' (English month in any letter case) to a date; any other text gives NULL."""
    text = col_of(text)
    return F.when(text.rlike(MONTH_NAME), F.try_to_date(F.initcap(text), "MMM dd, yyyy"))


def month_start_in_zone(month: str | Column, zone: str) -> Column:
    """Midnight of a date taken as wall-clock time in `zone`, as a UTC instant.

    Independent of the session time zone.
    """
    month = col_of(month)
    return F.make_timestamp(
        F.year(month), F.month(month), F.dayofmonth(month), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )


def digits_status(status: str | Column) -> Column:
    """Delinquency status read as a whole number when it is digits only, else NULL."""
    status = col_of(status)
    return F.when(status.rlike(r"^[0-9]+\z"), status.try_cast("int"))


def is_delinquent(status: str | Column) -> Column:
    """True when the status is digits only and not zero as a number."""
    status = col_of(status)
    return F.coalesce(status.rlike(r"^[0-9]+\z") & status.rlike(r"[1-9]"), F.lit(False))


def string_position(needle: str | Column, text: str | Column) -> Column:
    """1-based position of `needle` in `text`, 0 when absent, NULL when either is NULL."""
    return F.position(col_of(needle) if isinstance(needle, Column) else F.lit(needle), col_of(text))


def composite_key(*parts: str | Column) -> Column:
    """Parts joined without separator; NULL when any part is NULL (unlike concat_ws)."""
    return F.concat(*[col_of(p) for p in parts])


def last_char(text: str | Column) -> Column:
    return F.right(col_of(text), F.lit(1))


def probability(z: Column) -> Column:
    """Logistic function of a linear score."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clipped(p: str | Column, eps: float = 1e-7) -> Column:
    p = col_of(p)
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def cross_entropy(label: str | Column, p: str | Column, eps: float = 1e-7) -> Column:
    """Binary cross-entropy of one row, with the score clipped to [eps, 1-eps]."""
    q = clipped(p, eps)
    y = col_of(label).cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
