"""Structured Streaming jobs that keep warehouse tables up to date.

Results are independent of arrival order and batch size, and late-arriving rows are never dropped.
"""
