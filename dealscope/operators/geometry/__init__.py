"""Distributed operators on tables of triangle meshes and point clouds. A shape need not fit in one task."""
