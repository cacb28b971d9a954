"""Reusable DataFrame operators that are independent of the data source."""
