"""Iterative graph algorithms on the zone network and on chains of near-duplicate trips.

Every iteration is a join and an aggregation. State is written to the shared checkpoint directory
between iterations to truncate the lineage and tolerate executor loss.
"""
