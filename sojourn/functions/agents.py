"""Classify user-agent strings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, contains, lit, when

# Mobile device keywords, and known browsers in priority order. Matching is case-sensitive.
MOBILE_WORDS = ("Mobile", "Android", "iPhone")
BROWSERS = ("Chrome", "Firefox", "Safari", "Opera")
OTHER_BROWSER = "Other"


def device_type(user_agent: Column | str = "device") -> Column:
    """Return ``Mobile`` if the user agent has a mobile keyword, else ``Desktop`` (even if null)."""
    is_mobile = reduce(
        or_, (contains(user_agent, lit(keyword)) for keyword in MOBILE_WORDS)
    )
    return when(is_mobile, "Mobile").otherwise("Desktop").alias("device_type")


def browser(user_agent: Column | str = "device") -> Column:
    """Return the highest-priority browser found anywhere in the user agent, or ``Other``."""
    matches = (when(contains(user_agent, lit(name)), name) for name in BROWSERS)
    return coalesce(*matches, lit(OTHER_BROWSER)).alias("browser")
