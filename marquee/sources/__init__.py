"""Readers for the raw catalogue dumps."""
