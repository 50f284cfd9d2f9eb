"""playmart: music-listening analytics on Apache Spark.

Reads a song catalog and an activity log (typed tables, raw JSON lines, daily
CSV exports), matches plays to catalog songs, builds star schemas and keyed
lookup tables, keeps them current with append, replace and upsert loads, and
checks the results. Every transform is a DataFrame -> DataFrame function built
from Spark's own operators, so Catalyst plans it and the work spreads over the
cluster.
"""

__all__ = ["session", "schemas"]
