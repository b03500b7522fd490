SELECT mesh_id, count(*) AS n_vertices,
       count(nx + ny + nz) = count(*) AS has_normals, count(r + g + b) = count(*) AS has_colors,
       (min(x) + max(x)) / 2 AS center_x, (min(y) + max(y)) / 2 AS center_y, (min(z) + max(z)) / 2 AS center_z,
       max(x) - min(x) AS extent_x, max(y) - min(y) AS extent_y, max(z) - min(z) AS extent_z
FROM mesh_vertices
GROUP BY mesh_id
