"""clickflow: clickstream session analytics and ad-click statistics on Spark.

Batch jobs roll a shop's user-action log up into sessions, select cohorts of
sessions for analysis tasks and report their length distributions, an
hour-stratified sample, the top categories and their most active sessions.
Streaming jobs consume ad-click topics, ban users who click one ad too often,
and keep running click tables per place, a per-province ranking of ads and a
per-minute trend.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL built-ins so that Catalyst can prune, push down and code-generate.
"""

__version__ = "0.1.0"
