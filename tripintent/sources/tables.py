"""Declared schemas of the input tables and the readers that apply them.

Reading with a declared schema keeps column types stable whatever the files hold, and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS, DT, DBL = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType(),
    T.DecimalType(20, 4), T.DoubleType(),
)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "page_views": _schema(
        ("day", D), ("event_time", TS), ("event_id", S), ("session_id", S), ("device_id", S),
        ("user_key", S), ("user_id", L), ("line", S), ("page_type", S), ("client_type", S),
        ("checkin_day", D), ("checkin_city", S), ("poi_id", L), ("goods_id", L),
        ("location_type", I), ("intent_eligible", I), ("stay_ms", DBL),
        ("attrs", T.MapType(S, S, True)),
    ),
    "order_events": _schema(
        ("day", D), ("event_time", TS), ("event_id", S), ("session_id", S), ("order_key", S),
        ("order_id", L), ("user_key", S), ("device_id", S), ("biz_type", S), ("poi_id", L),
        ("goods_id", L), ("checkin_day", D), ("location_type", I), ("is_order", I), ("is_pay", I),
        ("is_consume", I), ("order_nights", I), ("pay_nights", I), ("consume_nights", I),
        ("order_amt", DT), ("pay_amt", DT), ("consume_amt", DT),
    ),
    "stays": _schema(
        ("day", D), ("checkin_day", D), ("order_id", L), ("user_id", L), ("user_key", S),
        ("biz_type", S), ("type", I), ("performance_type", I), ("is_excluded", I),
        ("is_ordered", I), ("is_consumed", I), ("room_nights", DBL),
    ),
    "reviews": _schema(
        ("day", D), ("review_id", L), ("order_id", L), ("body", S), ("tags", S),
        ("is_real", I), ("is_risky", I),
    ),
    "searches": _schema(
        ("day", D), ("query_id", S), ("keywords", S), ("device_id", S), ("search_time", TS),
    ),
    "channel_touches": _schema(
        ("day", D), ("event_id", S), ("channel", S), ("platform", S), ("placement", S),
        ("location_type", I), ("is_offline", I), ("date_range", I),
    ),
    "hotels": _schema(
        ("poi_id", L), ("poi_type", I), ("city", S), ("city_tier", S),
        ("city_tourism", T.ArrayType(S, True)), ("lat_e6", L), ("lon_e6", L), ("hotel_type", S),
        ("star_level", I), ("value_level", I), ("quality_type", I), ("tags", T.ArrayType(S, True)),
    ),
    "hotel_areas": _schema(
        ("poi_id", L), ("aoi_id", S), ("landmarks", S), ("is_university", I),
        ("is_transportation_hub", I), ("is_scenic_area", I), ("is_hospital", I),
        ("is_performance_sports_venue", I), ("is_convention_center", I), ("is_industrial_park", I),
    ),
    "rooms": _schema(("goods_id", L), ("room_id", L), ("room_type", I)),
    "calendar": _schema(
        ("day", D), ("holiday_name", S), ("holiday_type", S), ("is_holiday", I), ("is_weekend", I),
        ("is_vacation", I), ("day_of_week", I), ("is_festival", I),
    ),
    "user_snapshots": _schema(
        ("day", D), ("user_key", S), ("user_id", L), ("home_location", S), ("life_stage", I),
        ("age_range", I), ("value_level", I), ("member_level", I), ("segment", S),
    ),
    "survey_answers": _schema(
        ("session_id", S), ("survey_type", S), ("survey_intention", I), ("answered_at", TS),
    ),
    "published_model": _schema(
        ("feature", S), ("cut", DBL), ("below", DBL), ("above", DBL), ("missing", DBL),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of a table under a base folder: a Parquet file or a folder of Parquet files."""
    return os.path.join(base, f"{name}.parquet")


class Tables:
    """Reads the input tables under one base folder with their declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(table_path(self.base, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def day(self, name: str, day: date, column: str = "day") -> DataFrame:
        """One day of a day-partitioned table; the literal filter prunes partitions and row groups."""
        return self.read(name).where(F.col(column) == F.lit(day))

    def window(self, name: str, start: date, end: date, column: str = "day") -> DataFrame:
        """An inclusive range of days of a day-partitioned table."""
        return self.read(name).where(F.col(column).between(F.lit(start), F.lit(end)))
