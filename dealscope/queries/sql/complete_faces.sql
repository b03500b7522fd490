SELECT face.*, (a.y + b.y + c.y) / 3 AS mean_y,
       (b.y - a.y) * (c.z - a.z) - (b.z - a.z) * (c.y - a.y) AS cross_x,
       (b.z - a.z) * (c.x - a.x) - (b.x - a.x) * (c.z - a.z) AS cross_y,
       (b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x) AS cross_z,
       sqrt(cross_x * cross_x + cross_y * cross_y + cross_z * cross_z) / 2 AS area
FROM mesh_triangles face
JOIN mesh_vertices a ON a.mesh_id = face.mesh_id AND a.vertex_id = v0
JOIN mesh_vertices b ON b.mesh_id = face.mesh_id AND b.vertex_id = v1
JOIN mesh_vertices c ON c.mesh_id = face.mesh_id AND c.vertex_id = v2
