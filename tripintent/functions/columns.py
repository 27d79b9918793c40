"""Column expressions used across the pipeline. All of them stay inside Spark's code generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripintent import spec


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_id(c: str | Column) -> Column:
    """True when an id is present: not NULL, not empty and not the text 'NULL'."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*spec.INVALID_IDS)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def code_flags(c: str | Column, families: Mapping[str, Sequence]) -> list[Column]:
    """One 0/1 column per flag, set when the code is one of the flag's values; NULL gives 0."""
    c = col(c)
    out = []
    for name, codes in families.items():
        codes = codes if isinstance(codes, (tuple, list)) else (codes,)
        out.append(flag(c.isin(*codes)).alias(name))
    return out


def contains_any(text: str | Column, words: Iterable[str]) -> Column:
    """Case-sensitive literal substring test; NULL text never matches."""
    text = col(text)
    words = list(words)
    if not words:
        return F.lit(False)
    cond = None
    for w in words:
        term = F.contains(text, F.lit(w))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def lead_days(checkin: str | Column, day: str | Column) -> Column:
    """Signed days from the browsing day to the check-in day."""
    return F.datediff(col(checkin), col(day))


def date_to_key(day: str | Column) -> Column:
    """A day as the number yyyymmdd, the form in which other systems partition by day."""
    return F.date_format(col(day), "yyyyMMdd").cast("int")


def key_to_date(key: str | Column) -> Column:
    """The day of a yyyymmdd key, given as number or text; NULL if there is no such day."""
    return F.try_to_timestamp(col(key).cast("string"), F.lit("yyyyMMdd")).cast("date")


def iso_weekday(day: str | Column) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return F.weekday(col(day)) + 1


def parse_point(c: str | Column) -> Column:
    """Parses 'lat,lon' in degrees into a struct of two doubles; anything else gives NULL."""
    c = col(c)
    number = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*"
    ok = c.rlike(f"^{number},{number}$")
    parts = F.split(c, ",")
    lat = F.try_element_at(parts, F.lit(1)).try_cast("double")
    lon = F.try_element_at(parts, F.lit(2)).try_cast("double")
    return F.when(ok, F.struct(lat.alias("lat"), lon.alias("lon")))


def travel_distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the spherical law of cosines.

    The cosine is clamped to [-1, 1] with ``when`` so rounding never produces NaN and NULL inputs
    stay NULL.
    """
    r1, r2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(F.radians(lon1) - F.radians(lon2))
    clamped = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    return F.lit(spec.EARTH_RADIUS_KM) * F.acos(clamped)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0, else 0.0; a NULL numerator over a positive denominator gives NULL."""
    num, den = col(num), col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def quota_half_up(n: str | Column, p: int, q: int) -> Column:
    """round(n * p / q) half up, in exact integer arithmetic: (2*n*p + q) div (2*q)."""
    x = F.lit(2) * col(n).cast("long") * F.lit(p) + F.lit(q)
    return ((x - F.pmod(x, F.lit(2 * q))) / F.lit(2 * q)).cast("long")


def md5_rank_key(prefix: str, c: str | Column) -> Column:
    """Lowercase hex MD5 of prefix || value: a seeded, partition-independent shuffle order."""
    return F.md5(F.concat(F.lit(prefix), col(c)))


def trip_tag(tags: str | Column) -> Column:
    """The first trip-type value written in a review's tag text, NULL when absent."""
    tags = col(tags)
    start = F.instr(tags, spec.TRIP_TAG_PREFIX)
    rest = tags.substr(start + F.lit(len(spec.TRIP_TAG_PREFIX)), F.lit(1 << 30))
    value = F.substring_index(rest, '"', 1)
    return F.when(start > 0, value)


def page_group(page_type: str | Column) -> Column:
    """Name of the page group of an exact page type; NULL for ungrouped types."""
    page_type = col(page_type)
    expr = None
    for group, types in spec.PAGE_GROUPS.items():
        expr = (F.when if expr is None else expr.when)(page_type.isin(*types), F.lit(group))
    return expr


def event_attribute(attrs: str | Column, key: str) -> Column:
    """One value of the event attribute map; NULL when the map or key is absent."""
    return F.try_element_at(col(attrs), F.lit(key))
