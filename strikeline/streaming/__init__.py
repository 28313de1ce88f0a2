"""Structured Streaming jobs for the live feeds.

Quotes may be duplicated or arbitrarily late and must still count exactly once, so no watermark could safely
evict entries from a state store. The jobs keep their state in date-partitioned Parquet tables instead: a
micro-batch reads only the dates that it affects, and history uses storage but no executor memory.
"""
