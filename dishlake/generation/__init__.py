"""Reproducible synthetic data for all fourteen tables, at any scale."""
