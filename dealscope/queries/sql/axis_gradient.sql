SELECT mesh_id, vertex_id, share AS r, 0::DOUBLE AS g, 1 - share AS b, is_lowest, is_highest
FROM (
    SELECT mesh_id, vertex_id,
           if(extent_y < 1e-6, 0, (y - min(y) OVER (PARTITION BY mesh_id)) / extent_y) AS share,
           row_number() OVER (PARTITION BY mesh_id ORDER BY y, vertex_id) = 1 AS is_lowest,
           row_number() OVER (PARTITION BY mesh_id ORDER BY y DESC, vertex_id) = 1 AS is_highest
    FROM mesh_vertices JOIN $mesh_boxes USING (mesh_id)
)
