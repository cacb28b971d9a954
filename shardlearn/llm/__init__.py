"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take DataFrames and read only the columns listed in their docstrings, so other columns
cannot cause name collisions. ``jobs`` applies them to a directory of tables.
"""
