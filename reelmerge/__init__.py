"""reelmerge: load raw film-catalogue dumps into clean, keyed tables with Spark.

The library turns feeds of raw tab-separated dump lines into typed rows, sets
malformed lines aside, flattens ID lists into link tables, drops rows whose
parents are missing and merges every load into keyed tables with
insert-if-absent, upsert or set-union rules.  Everything runs as DataFrame
plans: no rows pass through the Spark driver.
"""

from reelmerge.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
