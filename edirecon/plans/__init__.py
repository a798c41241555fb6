"""Batch runs of the jobs with all their effects, commits and exports."""
