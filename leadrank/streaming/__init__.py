"""Structured Streaming versions of the jobs.

Each job returns an unstarted writer, so the caller chooses the trigger. When restarted from the
same checkpoint directory, a job resumes without losing or duplicating rows.
"""
