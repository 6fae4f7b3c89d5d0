"""ridefunnel: customer-funnel analytics for a ride-hailing app, written on Spark.

The library turns the raw tables of the app's funnel (installs, signups, ride
requests, charges and reviews) into the reports a growth team reads: headline
metrics, stage conversion and drop-off, platform and age breakdowns, hourly
demand, a dashboard dataset, seeded imputation of missing age bands and
lexicon-based review sentiment.  Every operator is a lazy function from
DataFrames to a DataFrame, so Catalyst plans the whole query.
"""

__version__ = "0.1.0"
