"""Readers and writers for source tables, invoice CSV, saved reports and tables that support upserts."""
