SELECT mesh_id, triangle_id, v0, v1, v2
FROM (SELECT *, unnest([v0, v1, v2]) AS vertex_id FROM mesh_triangles)
JOIN mesh_vertices USING (mesh_id, vertex_id)
JOIN $mesh_boxes USING (mesh_id)
WHERE abs(x - center_x) <= 0.375 * extent_x AND abs(y - center_y) <= 0.375 * extent_y
  AND abs(z - center_z) <= 0.375 * extent_z
GROUP BY mesh_id, triangle_id, v0, v1, v2
HAVING count(*) = 3
