"""Per-trip measures: durations, rider classes, tariffs, age bins and distances.

All are column expressions, so they stay inside whole-stage code generation.
Sums that must be exact are taken over integers (seconds) and divided once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Raw rider labels of each class across both log generations.
CASUAL_LABELS = ("Customer", "casual")
MEMBER_LABELS = ("Subscriber", "member")

@dataclass(frozen=True)
class Tariff:
    """Pay-per-ride prices in dollars: to unlock a bike, then per minute by bike type."""

    unlock_fee: float = 1.0
    electric: float = 0.42
    docked: float = 0.42
    classic: float = 0.17

    def per_minute(self, bike_type: str = "bike_type", others: float | None = None) -> Column:
        """Rate of a bike type; types without a price get ``others``."""
        rate = F.lit(others).cast("double")
        for kind, price in (("electric", self.electric), ("docked", self.docked), ("classic", self.classic)):
            rate = F.when(F.col(bike_type) == f"{kind}_bike", F.lit(price)).otherwise(rate)
        return rate


# Right-closed age bins used by the rider analyses; the first bin also holds 0.
AGE_BIN_EDGES = (0, 15, 18, 21, 24, 27, 30, 35, 40, 45, 50, 55, 60, 70, 90)

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111000.0


def signed_seconds(start: str = "started_at", end: str = "ended_at") -> Column:
    """End minus start in whole seconds; negative when a trip ends before it starts."""

    def of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    # Days and clock times, so that the session's time zone has no say.
    a, b = F.col(start), F.col(end)
    return F.datediff(b, a).cast("long") * SECONDS_PER_DAY + of_day(b) - of_day(a)


def wrapped_seconds(start: str = "started_at", end: str = "ended_at") -> Column:
    """Duration modulo one day, in ``[0, 86400)``: -60 s reads 86340 and 25 h reads 3600."""
    return F.pmod(signed_seconds(start, end), F.lit(SECONDS_PER_DAY))


def minutes_rounded(wrap: bool = True) -> Column:
    """Duration in minutes, wrapped to one day or signed, rounded half to even to a whole minute."""
    return F.bround((wrapped_seconds() if wrap else signed_seconds()) / 60.0, 0)


def rider_class(label: str = "rider_label") -> Column:
    """'casual', 'member' or NULL for any other label."""
    c = F.col(label)
    return F.when(c.isin(*CASUAL_LABELS), F.lit("casual")).when(c.isin(*MEMBER_LABELS), F.lit("member"))


def is_casual(label: str = "rider_label") -> Column:
    return F.col(label).isin(*CASUAL_LABELS)


def is_member(label: str = "rider_label") -> Column:
    return F.col(label).isin(*MEMBER_LABELS)


def age_bin(age: str = "age", top: float = 100, edges: Sequence[int] = AGE_BIN_EDGES) -> Column:
    """1-based bin of right-closed ``edges + (top,)``; bin 1 is ``[edges[0], edges[1]]``.

    Ages below the first edge or above ``top`` give NULL.
    """
    a = F.col(age)
    uppers = list(edges[1:]) + [top]
    expr = F.when(a.isNull() | (a < edges[0]) | (a > top), F.lit(None).cast("int"))
    for i, upper in enumerate(uppers, start=1):
        expr = expr.when(a <= upper, F.lit(i))
    return expr


def age_bin_uppers(top: float = 100, edges: Sequence[int] = AGE_BIN_EDGES) -> list:
    return list(edges[1:]) + [top]


def planar_metres(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Equirectangular distance in metres: longitude scaled by the cosine of the mean latitude."""
    mean_lat = F.radians((lat1 + lat2) / 2.0)
    return F.lit(METRES_PER_DEGREE) * F.hypot((lng2 - lng1) * F.cos(mean_lat), lat2 - lat1)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Spherical law of cosines on a 6371 km sphere; the cosine is clamped to [-1, 1]."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lng2) - F.radians(lng1))
    # least/greatest skip NULL, so guard it to keep a missing coordinate missing.
    clamped = F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c)))
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamped)
