"""gasflow: quality control and aggregation of greenhouse-gas analyzer time
series on Spark.

Raw analyzer logs become typed readings (with a quarantine of unreadable
lines), then gated one-minute CO2 / CH4 / CO statistics in site-local time
(the L0 product), then coverage-gated averages at coarser resolutions (L1),
with daily missing-data reports, progress marks for incremental runs,
banner-headed text exports and Structured Streaming variants.
"""

__version__ = "0.1.0"
