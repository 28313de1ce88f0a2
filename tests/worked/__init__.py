"""Tests for each named query using small synthetic inputs and hand-computed results, independent of the SQL definitions."""
