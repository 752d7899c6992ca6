"""Demand, route and revenue reports on cleaned trips.

Each report expects deduplicated trips, either from source files or from the trips table. Window
functions run only on pre-aggregated rows, to avoid data skew from busy zones or days.
"""
