"""ranktally: ranked-list poll analytics on Apache Spark.

Voters submit ordered lists of favourites.  ranktally turns those ballots into
scored votes, matches them to a curated catalogue, and builds leaderboards,
category shares, rarity and popularity metrics and voter profiles.  Under the
poll jobs sit general DataFrame operators (join, group, pivot, rank, filter,
deduplicate, union, dates, hashing, user functions) that can be called from
Python or chained by a declarative step runner.  Spark plans and executes all
of it; nothing is computed on the driver.
"""

__version__ = "0.1.0"
