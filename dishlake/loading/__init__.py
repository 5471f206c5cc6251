"""Data ingestion and export for a store: import, bulk loads, catalogues and reset."""
