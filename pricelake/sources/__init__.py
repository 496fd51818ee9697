"""Readers for stored tables, landed API responses and raw record batches."""
