"""Conversion model: boosted trees with cross-validated calibration and capture thresholds."""

__all__ = []
