"""Staging, tiering and monitoring predictions."""
