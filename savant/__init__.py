"""savant: developer-expertise analytics on Spark.

Reads Q&A site dumps (posts, votes, users), a roster of open-source committers and an
account store, credits every question, answer, vote and accepted answer to a user, topic
and day, and turns those counts into topic leaderboards, shares, percentiles, an overall
score and a full profile per account.  Everything is expressed with DataFrame operations
so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
