WITH marked AS (SELECT * FROM mesh_vertices JOIN $axis_gradient USING (mesh_id, vertex_id))
SELECT mesh_id, low.vertex_id AS lowest_id, low.x AS lowest_x, low.y AS lowest_y, low.z AS lowest_z,
       high.vertex_id AS highest_id, high.x AS highest_x, high.y AS highest_y, high.z AS highest_z
FROM (SELECT * FROM marked WHERE is_lowest) low
JOIN (SELECT * FROM marked WHERE is_highest) high USING (mesh_id)
