"""Batch jobs: land, load, publish, backfill, correct and repair."""
