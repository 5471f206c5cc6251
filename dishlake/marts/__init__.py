"""Derived tables and analyses that combine many of the marketplace tables."""
