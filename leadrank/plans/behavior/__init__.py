"""Behaviour features and reports from the event log."""
