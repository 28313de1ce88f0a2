"""Batch jobs that write tables: loads, the database feed, backfills and corrections."""
