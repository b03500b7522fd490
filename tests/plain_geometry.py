"""Plain Python reference implementations of mesh and point operations, used to verify the Spark jobs on small meshes."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from tests.plain_load import NUMBER_PATTERN
from tests.support import read_rows


@dataclass
class ReferenceMesh:
    """Coordinates keyed by vertex ID and vertex triples keyed by triangle ID, both ordered by key."""

    points: dict[int, np.ndarray]
    faces: dict[int, tuple[int, int, int]]

    def area(self, face: tuple[int, int, int]) -> float:
        a, b, c = (self.points[vertex_id] for vertex_id in face)
        return (
            math.sqrt(
                sum(component * component for component in np.cross(b - a, c - a))
            )
            / 2
        )

    def surface(self) -> float:
        return float(sum(map(self.area, self.faces.values())))

    def array(self) -> np.ndarray:
        return np.array(list(self.points.values()))

    def cleaned(self) -> ReferenceMesh:
        id_by_position = {}
        faces = {}
        seen = set()
        faces_by_edge = defaultdict(list)
        canonical_ids = {
            v: id_by_position.setdefault(tuple(point), v)
            for v, point in self.points.items()
        }
        for face_id, face in self.faces.items():
            a, b, c = (canonical_ids[v] for v in face)
            if (a, b, c) not in seen:
                seen |= {(a, b, c), (b, c, a), (c, a, b)}
                faces[face_id] = (a, b, c)
                for edge in {
                    frozenset(pair)
                    for pair in ((a, b), (b, c), (c, a))
                    if pair[0] != pair[1]
                }:
                    faces_by_edge[edge].append((-self.area(face), face_id))
        removed_ids = {
            face_id
            for edge_faces in faces_by_edge.values()
            for _, face_id in sorted(edge_faces)[2:]
        }
        points = {v: self.points[v] for v in id_by_position.values()}
        return ReferenceMesh(
            points,
            {
                face_id: face
                for face_id, face in faces.items()
                if face_id not in removed_ids
            },
        )

    def posed(self) -> ReferenceMesh:
        points = self.array()
        extent = np.ptp(points, axis=0)
        centre = (points.min(axis=0) + points.max(axis=0)) / 2
        points = centre + (points - centre) * (
            1.8 / extent.max() if extent.max() > 0.001 else 1
        )
        x, y, z = (points - points.mean(axis=0)).T
        rotated = np.column_stack([(-y, x, z), (x, y, z), (x, -z, y)][extent.argmax()])
        return ReferenceMesh(
            dict(zip(self.points, points.mean(axis=0) + rotated)), self.faces
        )

    def halved_and_coloured(self, axis: int, side: int) -> list[tuple]:
        plane = (self.array()[:, axis].min() + self.array()[:, axis].max()) / 2
        faces = [
            f
            for f in self.faces.values()
            if side * (sum(self.points[v][axis] for v in f) / 3 - plane) <= 1e-11
        ]
        points = np.array(
            [
                self.points[vertex_id]
                for vertex_id in sorted(set().union(*faces) or self.points)
            ]
        )
        coords = points[:, axis]
        fractions = (
            (coords - coords.min()) / np.ptp(coords)
            if np.ptp(coords) >= 1e-6
            else 0 * coords
        )
        extreme_indices = int(coords.argmin()), int(coords.argmax())
        return [
            (
                i,
                *point,
                fraction,
                0.0,
                1 - fraction,
                i == extreme_indices[0],
                i == extreme_indices[1],
                bool(faces),
            )
            for i, (point, fraction) in enumerate(
                zip(points.tolist(), fractions.tolist())
            )
        ]


def read_reference_meshes(data_dir: str) -> dict[int, ReferenceMesh]:
    """Read meshes with at least one vertex, dropping faces that reference a missing vertex."""
    meshes = {}
    for row in sorted(
        read_rows(data_dir, "mesh_vertices"), key=lambda row: row["vertex_id"]
    ):
        mesh = meshes.setdefault(row["mesh_id"], ReferenceMesh({}, {}))
        mesh.points[row["vertex_id"]] = np.array([row["x"], row["y"], row["z"]])
    for row in sorted(
        read_rows(data_dir, "mesh_triangles"), key=lambda row: row["triangle_id"]
    ):
        face = row["v0"], row["v1"], row["v2"]
        if (
            row["mesh_id"] in meshes
            and set(face) <= meshes[row["mesh_id"]].points.keys()
        ):
            meshes[row["mesh_id"]].faces[row["triangle_id"]] = face
    return meshes


def parse_ply(text: str | None) -> tuple[ReferenceMesh, list[dict[str, float]]] | None:
    """Parse ASCII PLY text into a mesh and its vertex properties, or return None if it is invalid."""
    lines = [line.split() for line in (text or "").split("\n")]
    if lines[0] != ["ply"] or ["end_header"] not in lines:
        return None
    header_end = lines.index(["end_header"])
    header = [tokens for tokens in lines[1:header_end] if tokens[:1] != ["comment"]]
    body = lines[header_end + 1 :]
    names = [tokens[2] for tokens in header[2:-2]]
    vertex_count = int(header[1][2])
    face_count = int(header[-2][2])
    if header[0] != ["format", "ascii", "1.0"] or not {"x", "y", "z"} <= set(names):
        return None
    if vertex_count == 0 or len(body) < vertex_count + face_count:
        return None
    vertices, triangles = [], []
    for tokens in body[:vertex_count]:
        if len(tokens) != len(names) or not all(
            NUMBER_PATTERN.fullmatch(t) and math.isfinite(float(t)) for t in tokens
        ):
            return None
        vertices.append(dict(zip(names, map(float, tokens))))
    for tokens in body[vertex_count : vertex_count + face_count]:
        if len(tokens) < 4 or not all(
            re.fullmatch("[0-9]+", token) for token in tokens
        ):
            return None
        count, *vertex_ids = map(int, tokens)
        if count != len(vertex_ids) or max(vertex_ids) >= vertex_count:
            return None
        triangles += [
            (vertex_ids[0], b, c) for b, c in zip(vertex_ids[1:], vertex_ids[2:])
        ]
    points = {
        i: np.array([vertex[axis] for axis in "xyz"])
        for i, vertex in enumerate(vertices)
    }
    return ReferenceMesh(points, dict(enumerate(triangles))), vertices
