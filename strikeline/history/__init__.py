"""Time-series analytics. Each symbol or contract has one row per day, so window size is bounded by the day count."""
