"""Member feature derivations as column expressions.

Defaults are the propensity workload's settings: imputed age 40 (10 for
juvenile members), age cap 99, household assets cap 1,000,000 and imputed
tenure 25 years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPUTE_AGE = 40
IMPUTE_JUVENILE_AGE = 10
MAX_AGE = 99
MAX_ASSETS = 1_000_000
IMPUTE_TENURE = 25

# Generation bands by birth year: (last birth year of the band, label).
GENERATION_BANDS = [
    (1945, "F Seniors"),
    (1955, "E LeadBoomers"),
    (1964, "D TailBoomers"),
    (1974, "C GenX"),
    (1990, "B Millennial"),
    (2010, "A GenZ"),
]
GENERATION_UNKNOWN = "UNKNOWN"

# Full retirement age by birth year: up to 1942 65, up to 1954 66, then per year
# 1955-1959, and 67 for later years.
RETIREMENT_AGE_UP_TO = [(1942, 65.0), (1954, 66.0)]
RETIREMENT_AGE_BY_YEAR = {1955: 66.1667, 1956: 66.3333, 1957: 66.5, 1958: 66.6667, 1959: 66.8333}
RETIREMENT_AGE_LATER = 67.0


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def clamp(x: Column, lo, hi) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), x))


def guarded_share(total: Column, numerator: Column, cap: float = 1.0) -> Column:
    """``numerator / total`` capped at ``cap``; 0 when the total is NULL or below 1.

    ``least`` skips NULLs, so a NULL numerator yields the cap.
    """
    ratio = F.try_divide(numerator.cast("double"), total.cast("double"))
    return F.when(total.isNull() | (total < 1), F.lit(0.0)).otherwise(F.least(F.lit(cap), ratio))


def imputed_age(age="CUSTAGE", member_type="EMBRTYP", default=IMPUTE_AGE, juvenile=IMPUTE_JUVENILE_AGE) -> Column:
    return F.coalesce(_c(age), F.when(_c(member_type) == "JUV", F.lit(juvenile)).otherwise(F.lit(default)))


def age_cust(age="CUSTAGE", member_type="EMBRTYP", max_age=MAX_AGE) -> Column:
    return clamp(imputed_age(age, member_type), 0, max_age).cast("int")


def generation_segment(birth="BIRTHDTE") -> Column:
    y = F.year(_c(birth))
    expr = None
    for last_year, label in GENERATION_BANDS:
        expr = (F.when(y <= last_year, label) if expr is None else expr.when(y <= last_year, label))
    return expr.otherwise(GENERATION_UNKNOWN)


def retirement_age(birth="BIRTHDTE") -> Column:
    y = F.year(_c(birth))
    expr = None
    for last_year, age in RETIREMENT_AGE_UP_TO:
        expr = F.when(y <= last_year, F.lit(age)) if expr is None else expr.when(y <= last_year, F.lit(age))
    for year, age in RETIREMENT_AGE_BY_YEAR.items():
        expr = expr.when(y == year, F.lit(age))
    return F.when(y.isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(F.lit(RETIREMENT_AGE_LATER)))


def premium_share(total="TOTPREM", parts=("TRADPREM", "ULPREM", "VULPREM")) -> Column:
    """Share of the total premium held in the listed products (one NULL part gives 1)."""
    numerator = None
    for p in parts:
        numerator = _c(p).cast("double") if numerator is None else numerator + _c(p).cast("double")
    return guarded_share(_c(total), numerator)


def face_amount_share(total="TOTSA", primary="TRADSA", others=("ULSA", "VULSA")) -> Column:
    """Share of the face amount: the primary part, or when it is NULL the other
    parts summed with NULL as 0."""
    rest = None
    for p in others:
        term = F.coalesce(_c(p).cast("double"), F.lit(0.0))
        rest = term if rest is None else rest + term
    return guarded_share(_c(total), F.coalesce(_c(primary).cast("double"), rest))


def has_positive(x) -> Column:
    """1 when positive, 0 when not, NULL when NULL."""
    return F.when(_c(x).isNull(), F.lit(None).cast("int")).otherwise((_c(x) > 0).cast("int"))


def capped_assets(x="HHAUA", cap=MAX_ASSETS, type_: str = "decimal(14,2)") -> Column:
    """Cap at ``cap``; NULL becomes the cap."""
    return F.coalesce(F.least(_c(x), F.lit(cap)), F.lit(cap)).cast(type_)


def owns_any(x="HHWRAPOWN") -> Column:
    return (F.coalesce(_c(x), F.lit(0)) > 0).cast("int")


def imputed_tenure(tenure="YEARSMEMBER", since_purchase="YRSPURCH", default=IMPUTE_TENURE, cap=MAX_AGE) -> Column:
    filled = F.coalesce(_c(tenure), F.when(_c(since_purchase) > 0, _c(since_purchase)), F.lit(default))
    return F.least(F.lit(cap), filled).cast("int")


def membership_years(snapshot="EFF_BEG_DT", member_since="MBRDT", tenure: Column | None = None) -> Column:
    years = F.greatest(F.lit(0.0), F.datediff(_c(snapshot), _c(member_since)) / F.lit(365.25))
    return F.when(_c(member_since).isNull(), tenure.cast("double")).otherwise(years)


def assets_per_year(assets="PROPASSETS", tenure: Column | None = None) -> Column:
    return _c(assets).cast("double") / F.greatest(F.lit(0.5), tenure.cast("double"))
