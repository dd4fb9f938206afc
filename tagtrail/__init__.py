"""Keyword and public-event analytics on Spark.

The package turns an ad-impression text log, two text dictionaries, an event
catalogue and recorded search and guest-list pages into three reports:

* the distinct keywords seen per log day and city,
* per keyword, event day and event city: declared visitors and the most
  frequent description words,
* the guests who occur most often across the events found for the keywords.

Every step is a lazy DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scans and
picks join strategies; the jobs in :mod:`tagtrail.plans.jobs` wire them
together over a folder of input tables.
"""

__all__ = ["config", "functions", "sources", "operators", "plans", "streaming"]
