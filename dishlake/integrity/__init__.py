"""Constraint audits, and deletes that preserve referential integrity."""
