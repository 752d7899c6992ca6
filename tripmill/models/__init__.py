"""Models of fares, durations, tips, demand and anomalies.

Training first pre-aggregates trips into counts or sums per group in a single pass. Fitting then
iterates over these aggregates, whose cardinality levels off as the number of trips grows.
"""
