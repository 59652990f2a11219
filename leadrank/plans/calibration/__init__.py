"""Stratified sampling and score calibration."""
