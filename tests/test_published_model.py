"""The published model: reasons for scores, drift of inputs and cases for review, on small made-up tables."""

import math
import random
from datetime import date

import pytest

from tripintent.operators import analysis

RULES = "feature string, cut double, below double, above double, missing double"


def test_review_cases_hold_wrongly_scored_answers_with_their_behaviour(spark):
    d1, d2 = date(2026, 5, 1), date(2026, 5, 2)
    answers = spark.createDataFrame([("wrong", 1), ("wrong", 1), ("both", 0), ("both", 1), ("right", 0), ("quiet", 0), ("open", None)],
                                    "session_id string, survey_intention int")
    scores = spark.createDataFrame([("wrong", 1, 0.9, d1), ("wrong", 0, 0.2, d2), ("both", 0, 0.1, d1), ("right", 1, 0.8, d1),
                                    ("right", 0, 0.1, d2), ("quiet", 1, 0.7, d1)],
                                   "session_id string, intention int, intention_prob double, score_day date")
    view = lambda session, event, poi, checkin, query, line="hotel": (
        d1, None, checkin, session, "u", "dev", poi, "city", 0, "poi_detail", 1.0, event, {"query_id": query}, None, line, 1)
    views = spark.createDataFrame(
        [view("wrong", "e1", 7, d2, "query1"), view("wrong", "e1", 7, d2, "query1"), view("wrong", "e2", 7, d1, "abc"),
         view("wrong", "e3", None, None, "query2"), view("wrong", "NULL", 8, d1, "query1"), view("wrong", "e4", 9, d1, "query1", "flight")],
        "day date, user_id long, checkin_day date, session_id string, user_key string, device_id string, poi_id long, checkin_city string, "
        "goods_id long, page_type string, stay_ms double, event_id string, attrs map<string,string>, event_time timestamp_ntz, "
        "line string, location_type int")
    searches = spark.createDataFrame([(d1, "query1", "lake "), (d1, "query1", "lake "), (d1, "query1", "Lake"), (d1, "query2", ""),
                                      (d2, "query1", "late"), (d1, "abc", "short"), (d1, "query2", None)], "day date, query_id string, keywords string")
    orders = spark.createDataFrame([("wrong", 1), ("wrong", 1), ("quiet", 0)], "session_id string, is_order int")
    got = sorted(tuple(r) for r in analysis.review_cases(answers, scores, views, searches, orders).collect())
    assert got == [("quiet", 0, 1, 0.7, d1, 0, [], [], 0), ("wrong", 1, 0, 0.2, d2, 1, [d1, d2], ["Lake", "lake "], 1)]
