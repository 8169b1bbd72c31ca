"""Default settings of the member propensity workload."""

from __future__ import annotations

import datetime as dt

from panelprop.operators.periods import Calendar

# Half-yearly periods: four training periods, one test period, one serving period.
DEFAULT_CALENDAR = Calendar.of(
    train=["2022-01-01", "2022-07-01", "2023-01-01", "2023-07-01"],
    test=["2024-01-01"],
    serving=["2024-07-01"],
)

CLIENT_KEY = "cifidnbr"
PERIOD_COL = "adjusted_effective_date"
LABEL = "target"
RARE_LEVEL_THRESHOLD_PCT = 5.0
RARE_LEVEL_COLUMNS = ["segment", "age_segment"]
SENTINELS = {"segment": ["AGE UNKNOWN"], "age_segment": ["UNKNOWN"]}
NON_RESPONSE_RATIO = 4
SEED = 42

# Columns of the gold table, in order (label and split only when training).
GOLD_FEATURES = [
    "age_cust",
    "age_segment",
    "segment",
    "embrtyp",
    "socsec_full_retire_age",
    "pct_cvlprem_totprem",
    "pct_cvlsa_totsa",
    "hh_aua",
    "hhaua",
    "hh_own_wrap",
    "yearsmember",
    "mbr_yrs",
    "tot_aum_per_yrmbr",
    "est_household_income",
    "home_value",
    "num_children",
    "urbanicity",
    "net_worth_band",
]
CATEGORICAL_FEATURES = ["age_segment", "segment", "embrtyp", "urbanicity", "net_worth_band"]


def fit_period_end(calendar: Calendar = DEFAULT_CALENDAR) -> dt.date:
    """Snapshots before the first test period are training-period rows."""
    return min(calendar.test)
