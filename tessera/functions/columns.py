"""Column expressions shared by the jobs (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6373.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_from_text(c: str | Column) -> Column:
    """Numeric text such as ``"75.5"`` as a double; null when it is not a number."""
    return F.trim(col_of(c)).try_cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def haversine_km(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees; null if a coordinate is missing."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def arc_km(degrees: str | Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Length of an arc of ``degrees`` on the sphere."""
    return col_of(degrees) * F.lit(radius_km * math.pi / 180.0)


def bool_text(c: str | Column) -> Column:
    """Boolean as 'True' / 'False', null as 'None'."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit("None")).when(c, F.lit("True")).otherwise(F.lit("False"))


def landing_outcome_text(success: str | Column, landing_type: str | Column) -> Column:
    """Outcome label such as 'True ASDS' or 'None None' from a core's landing fields."""
    return F.concat(bool_text(success), F.lit(" "), F.coalesce(col_of(landing_type), F.lit("None")))


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(d), "month")
