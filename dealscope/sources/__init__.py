"""Readers and writers for tables, CSV files and PLY models."""
