"""Queries and jobs on the mesh, point cloud and PLY file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.vectors import AXES, COLOUR_COLUMNS, NORMAL_COLUMNS
from dealscope.operators.geometry import (
    editing,
    meshes,
    neighbours,
    repair,
    sampling,
    voxels,
)
from dealscope.plans import mesh_jobs
from dealscope.runtime import new_scratch_path
from dealscope.sources.ply import PlyModels
from dealscope.sources.tables import read_meshes, read_table


def process_meshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, scale, orient, clip and colour every mesh, saving each stage, and return the final vertices."""
    return mesh_jobs.process_meshes(
        read_meshes(spark, data_dir), new_scratch_path(spark, "meshes")
    )


def mesh_surface_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every scaled and oriented mesh to a point cloud and a voxel grid, and count the points and voxels."""
    return mesh_jobs.mesh_surface_voxels(
        read_meshes(spark, data_dir), new_scratch_path(spark, "voxels")
    )


def run_mesh_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every mesh's transformed, sampled, clipped and coloured stages as PLY files, and return their vertices."""
    return mesh_jobs.run_mesh_stages(
        read_meshes(spark, data_dir), new_scratch_path(spark, "stages")
    )


def import_ply_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploaded PLY models into mesh tables, and return a summary of each file."""
    models = PlyModels.from_texts(read_table(spark, data_dir, "ply_files"))
    return mesh_jobs.import_ply(models, new_scratch_path(spark, "imported"))


def export_ply_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every mesh as a PLY file, then read back and summarise each file."""
    return mesh_jobs.export_ply(
        read_meshes(spark, data_dir), new_scratch_path(spark, "exported")
    )


def export_cloud_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every point cloud as a PLY file, then read back and summarise each file."""
    return mesh_jobs.export_clouds(
        read_table(spark, data_dir, "cloud_points"), new_scratch_path(spark, "exported")
    )


def mesh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, attribute flags and bounding box of every mesh."""
    return meshes.summarize(read_meshes(spark, data_dir))


def weld_meshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge coincident vertices and return the deduplicated faces."""
    return repair.weld(read_meshes(spark, data_dir)).triangles


def drop_non_manifold_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the welded faces after dropping non-manifold ones, so that at most two faces share an edge."""
    return repair.drop_non_manifold_faces(read_meshes(spark, data_dir)).triangles


def vertex_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a normal for every vertex, computing them for meshes with missing normals."""
    return meshes.ensure_normals(read_meshes(spark, data_dir)).drop(
        *AXES, *COLOUR_COLUMNS
    )


def scale_and_orient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every mesh to a height of 1.8, with its longest side along the vertical axis."""
    return editing.scale_and_orient(read_table(spark, data_dir, "mesh_vertices")).drop(
        *COLOUR_COLUMNS
    )


def clip_meshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every mesh to its lower half and return the faces, with vertices reindexed."""
    return editing.clip_at_centre(read_meshes(spark, data_dir)).triangles


def crop_meshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faces within the central three quarters of each mesh's bounding box."""
    return editing.crop(read_meshes(spark, data_dir), scale=0.75).triangles


def axis_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour every mesh by height and mark its lowest and highest vertices."""
    return editing.axis_gradient(read_table(spark, data_dir, "mesh_vertices")).drop(
        *AXES, *NORMAL_COLUMNS
    )


def axis_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of every mesh's lowest and highest vertices."""
    return editing.axis_extrema(read_table(spark, data_dir, "mesh_vertices"))


def sample_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50,000 points uniformly from the surface of every mesh."""
    return sampling.sample_surface(read_meshes(spark, data_dir))


def cloud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count, colour flag, size and voxel count of every point cloud."""
    return voxels.summarize_clouds(read_table(spark, data_dir, "cloud_points"))


def point_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a surface normal for every scanned point from its 30 nearest neighbours."""
    points_df = neighbours.point_normals(read_table(spark, data_dir, "cloud_points"))
    return points_df.select("point_id", "cloud_id", *NORMAL_COLUMNS)


def voxelize_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every point cloud to a sparse grid of occupied voxels."""
    return voxels.voxelize(read_table(spark, data_dir, "cloud_points"))


def sample_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 3,000 voxels from every grid, for a lightweight preview."""
    return voxels.sample_voxels(voxelize_clouds(spark, data_dir).drop("n_points"))
