SELECT mesh_id, coalesce(box.n_vertices, 0) AS n_vertices, coalesce(faces, 0) AS n_triangles,
       box.n_vertices IS NULL AS is_empty, has_normals IS TRUE AS has_normals, has_colors IS TRUE AS has_colors,
       center_x, center_y, center_z, extent_x, extent_y, extent_z,
       sqrt(extent_x * extent_x + extent_y * extent_y + extent_z * extent_z) AS diagonal
FROM $mesh_boxes box
FULL JOIN (SELECT mesh_id, count(*) AS faces FROM mesh_triangles GROUP BY mesh_id) USING (mesh_id)
