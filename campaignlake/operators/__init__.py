"""Reusable DataFrame operators: newest rows, activity measures, best offers,
quality checks, estimates, dependency-graph walks and run-log transforms."""
