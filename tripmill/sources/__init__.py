"""Readers for raw data, loaded tables and object listings."""
