"""Reusable query fragments over the marketplace tables."""
