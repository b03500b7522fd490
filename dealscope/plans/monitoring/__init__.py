"""Panels for the database, host and exchange-rate dashboards, computed from a table of metric samples."""
