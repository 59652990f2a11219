"""The streaming jobs, run over replays of the stored tables."""
