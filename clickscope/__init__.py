"""Clickstream session analytics on Spark.

Raw shop actions (searches, clicks, orders, payments) are typed, rolled up into
sessions, joined to user profiles and filtered to a cohort; reports describe how
session duration and depth are distributed.  Ad-click messages are parsed and
aggregated as Structured Streaming jobs.  Everything is written with the
DataFrame API so Catalyst plans the work.
"""

from clickscope.params import TaskParams

__all__ = ["TaskParams"]
