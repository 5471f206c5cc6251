"""Readers and writers for exports, stores, published results and relational databases."""
