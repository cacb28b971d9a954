"""Helpers that build Column expressions."""
