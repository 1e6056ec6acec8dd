"""The catalogue jobs and reports."""
