"""Readers and writers: input tables, CSV files, output tables, saved models and checkpoints."""
