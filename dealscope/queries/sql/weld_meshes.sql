WITH merged AS (
    SELECT mesh_id, vertex_id, min(vertex_id) OVER (PARTITION BY mesh_id, x, y, z) AS id FROM mesh_vertices
)
SELECT face.mesh_id, triangle_id, a.id AS v0, b.id AS v1, c.id AS v2
FROM mesh_triangles face
JOIN merged a ON a.mesh_id = face.mesh_id AND a.vertex_id = face.v0
JOIN merged b ON b.mesh_id = face.mesh_id AND b.vertex_id = face.v1
JOIN merged c ON c.mesh_id = face.mesh_id AND c.vertex_id = face.v2
QUALIFY triangle_id = min(triangle_id)
    OVER (PARTITION BY face.mesh_id, list_sort([[a.id, b.id], [b.id, c.id], [c.id, a.id]]))
