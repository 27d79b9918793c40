"""Declared output tables keep their comments, and the dictionary reports what a day fills."""

from pyspark.sql import types as T

from tripintent.plans import daily
from tripintent.sources import sinks, storage
from tripintent.sources.descriptions import bundle_column, event_column


def test_comments_are_made_from_the_family_of_a_flag():
    assert event_column("is_tier1_city") == "1 if the hotel's city is marked tier1 city, else 0"
    assert bundle_column("tier1_city_cnt") == "Views for which the hotel's city is marked tier1 city"
    assert bundle_column("search_cnt") == "Views for which the view came from a logged search"
    assert bundle_column("search_page_cnt") == "Views of search pages"
    assert bundle_column("room_list_time") == "Seconds spent on room list pages"
    assert bundle_column("is_star5") == "1 if for an ordered view the hotel is marked star5, else 0"
    assert bundle_column("is_senior") == "1 if for any view the user belongs to the group senior, else 0"
