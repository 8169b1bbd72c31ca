"""Member feature table: one projection over a (lower-cased) member extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelprop.functions import features as fx

FEATURE_COLUMNS = [
    "age_cust",
    "age_segment",
    "socsec_full_retire_age",
    "pct_cvlprem_totprem",
    "pct_cvlsa_totsa",
    "hh_aua",
    "hhaua",
    "hh_own_wrap",
    "yearsmember",
    "mbr_yrs",
    "tot_aum_per_yrmbr",
]


def add_member_features(
    df: DataFrame,
    *,
    impute_age: int = fx.IMPUTE_AGE,
    max_age: int = fx.MAX_AGE,
    max_assets: int = fx.MAX_ASSETS,
    impute_tenure: int = fx.IMPUTE_TENURE,
) -> DataFrame:
    """Add age, generation, retirement-age, share, asset and tenure features.

    ``hhaua`` and ``yearsmember`` are replaced by their capped / imputed
    versions; every other input column is kept. One output row per input row.
    """
    tenure = fx.imputed_tenure("yearsmember", "yrspurch", impute_tenure, max_age)
    assets_type = df.schema["hhaua"].dataType.simpleString()
    derived = {
        "age_cust": fx.clamp(fx.imputed_age("custage", "embrtyp", impute_age), 0, max_age).cast("int"),
        "age_segment": fx.generation_segment("birthdte"),
        "socsec_full_retire_age": fx.retirement_age("birthdte"),
        "pct_cvlprem_totprem": fx.premium_share("totprem", ("tradprem", "ulprem", "vulprem")),
        "pct_cvlsa_totsa": fx.face_amount_share("totsa", "tradsa", ("ulsa", "vulsa")),
        "hh_aua": fx.has_positive("hhaua"),
        "hhaua": fx.capped_assets("hhaua", max_assets, assets_type),
        "hh_own_wrap": fx.owns_any("hhwrapown"),
        "yearsmember": tenure,
        "mbr_yrs": fx.membership_years("eff_beg_dt", "mbrdt", tenure),
        "tot_aum_per_yrmbr": fx.assets_per_year("propassets", tenure),
    }
    return df.withColumns(derived)
