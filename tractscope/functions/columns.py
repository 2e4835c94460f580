"""Scalar column expressions. Each takes and returns a ``Column`` and stays JVM-side."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractscope import schemas as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def build_tract_id(state: str | Column, county: str | Column, tract: str | Column) -> Column:
    """State, county and tract parts joined into one id; NULL when any part is NULL."""
    return F.concat(col(state), col(county), col(tract))


def pad_tract_id(c: str | Column, width: int = 11) -> Column:
    """Tract id as text, left-padded with zeros to ``width`` characters.

    Ids that lost their leading zeros by being read as numbers get them back.
    The value is converted through a long, never a double, so no digit is rounded.
    """
    c = col(c)
    return F.lpad(c.cast("string"), width, "0")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Floating division that is NULL for a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def minority_share(race_total: str | Column, white_alone: str | Column) -> Column:
    """(race total - white alone) / race total. Hispanic origin does not enter."""
    return safe_ratio(col(race_total) - col(white_alone), col(race_total))


#: A number in digits, with an optional sign, fraction and exponent.
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_cast(c: str | Column, dtype: str, what: str) -> Column:
    """Cast that fails the job on a value that cannot be read, whatever the ANSI setting.

    NULL stays NULL. Used for values the staging rules require to be numeric; a
    double must be written as a number, so `1000d` and `NaN` fail.
    """
    if isinstance(c, str):
        # One SQL expression: built in a single call instead of a dozen column objects.
        name = "`" + c.replace("`", "``") + "`"
        reads = f"{name} RLIKE r'{NUMBER}'" if dtype == "double" else "true"
        message = f"cannot read {what} as {dtype}: '".replace("'", "\\'")
        return F.expr(
            f"CASE WHEN {name} IS NOT NULL AND (try_cast({name} AS {dtype}) IS NULL OR NOT {reads}) "
            f"THEN raise_error(concat('{message}', CAST({name} AS STRING), '\\'')) "
            f"ELSE try_cast({name} AS {dtype}) END"
        )
    cast = c.try_cast(dtype)
    if dtype == "double":
        cast = F.when(c.cast("string").rlike(NUMBER), cast)
    return F.when(
        c.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} as {dtype}: '"), c.cast("string"), F.lit("'"))),
    ).otherwise(cast)


def round_half_up(x: Column, places: int = 3) -> Column:
    """Rounds a non-negative double half away from zero, as floor(x * 10^p + 0.5) / 10^p."""
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def weighted_score(ranks: Sequence[str | Column], weights: Sequence[float] = S.DEFAULT_WEIGHTS) -> Column:
    """Weighted sum of the ranks, added in the given order, rounded to three places."""
    if len(ranks) != len(weights):
        raise ValueError("one weight per rank is required")
    total = None
    for r, w in zip(ranks, weights):
        term = F.lit(float(w)) * col(r)
        total = term if total is None else total + term
    return round_half_up(total, 3)


def is_tract_code(c: str | Column) -> Column:
    """True when the value is exactly eleven ASCII digits."""
    return col(c).rlike(r"^[0-9]{11}\z")


def is_plain_decimal(c: str | Column) -> Column:
    """True for digits, optionally followed by one '.' and digits."""
    return col(c).rlike(r"^[0-9]+(\.[0-9]+)?\z")


def is_signed_integer(c: str | Column) -> Column:
    """True for an optional '-' followed by digits."""
    return col(c).rlike(r"^-?[0-9]+\z")


def race_group(race: str | Column = "derived_race", ethnicity: str | Column = "derived_ethnicity") -> Column:
    """'White Non-Hispanic' for exactly White and Not Hispanic or Latino, else 'Minority'.

    'Minority' is a catch-all: NULL or unreported race or ethnicity, spelling
    variants and Hispanic White applicants all land there, which inflates the
    group's counts. Matching is exact, so case and spaces matter.
    """
    white = (col(race) == F.lit(S.WHITE_RACE)) & (col(ethnicity) == F.lit(S.NOT_HISPANIC))
    return F.when(white, F.lit(S.GROUP_WHITE)).otherwise(F.lit(S.GROUP_MINORITY))


def collateral_denial_flag(action: str | Column = "action_taken", reason: str | Column = "denial_reason_1") -> Column:
    """True for a denial whose first reason is exactly '4' (collateral); never NULL."""
    cond = (col(action) == F.lit(S.ACTION_DENIED)) & (col(reason) == F.lit(S.COLLATERAL_REASON))
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def tract_type(minority_pct: str | Column = "minority_pct", threshold: float = S.MAJORITY_THRESHOLD) -> Column:
    """'Minority-Majority' above the threshold, 'White-Majority' at or below, NULL for NULL."""
    m = col(minority_pct)
    return F.when(m > F.lit(threshold), F.lit(S.MINORITY_MAJORITY)).when(m <= F.lit(threshold), F.lit(S.WHITE_MAJORITY))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = S.EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h))


def count_where(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false); a long."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def any_equal(columns: Iterable[str | Column], value: str) -> Column:
    """True when any of the columns equals the value exactly."""
    out = None
    for c in columns:
        e = F.coalesce(col(c) == F.lit(value), F.lit(False))
        out = e if out is None else (out | e)
    return out
