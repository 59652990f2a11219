"""Capture thresholds and ranking quality."""
