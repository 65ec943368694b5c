"""Web access-log analytics on Spark.

The library turns Combined Log Format lines into raw, cleansed and curated
detail tables, builds hourly request reports per client and across clients,
and offers traffic, quality, bot and streaming jobs over the same data.

Every function takes and returns DataFrames or Columns built from Spark's
native expressions, so Catalyst plans and optimises the whole chain.  Nothing
here starts a session or runs an action at import time.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
