SELECT mesh_id, vertex_id,
       CASE WHEN has_normals THEN nx WHEN size > 0 THEN sum_x / size ELSE 0 END AS nx,
       CASE WHEN has_normals THEN ny WHEN size > 0 THEN sum_y / size ELSE 0 END AS ny,
       CASE WHEN has_normals THEN nz WHEN size > 0 THEN sum_z / size ELSE 0 END AS nz,
       NOT has_normals AS computed
FROM mesh_vertices
JOIN $mesh_boxes USING (mesh_id)
LEFT JOIN (
    SELECT mesh_id, vertex_id, sum(cross_x) AS sum_x, sum(cross_y) AS sum_y, sum(cross_z) AS sum_z,
           sqrt(sum_x * sum_x + sum_y * sum_y + sum_z * sum_z) AS size
    FROM (SELECT *, unnest([v0, v1, v2]) AS vertex_id FROM $complete_faces)
    GROUP BY mesh_id, vertex_id
) USING (mesh_id, vertex_id)
