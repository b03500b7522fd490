"""Spark jobs for venture-deal data, service metrics and 3D geometry."""

__version__ = "0.1.0"
