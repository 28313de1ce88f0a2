"""Curve calibration and machine learning models."""
