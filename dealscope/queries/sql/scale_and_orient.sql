WITH scaled AS (
    SELECT mesh_id, vertex_id, nx, ny, nz, greatest(extent_x, extent_y, extent_z) AS size,
           CASE size WHEN extent_x THEN 'x' WHEN extent_y THEN 'y' ELSE 'z' END AS longest,
           if(size > 0.001, 1.8 / size, 1) AS factor,
           center_x + (x - center_x) * factor AS px, center_y + (y - center_y) * factor AS py,
           center_z + (z - center_z) * factor AS pz
    FROM mesh_vertices JOIN $mesh_boxes USING (mesh_id)
)
SELECT mesh_id, vertex_id,
       CASE longest WHEN 'x' THEN mx - (py - my) ELSE px END AS x,
       CASE longest WHEN 'x' THEN my + (px - mx) WHEN 'z' THEN my - (pz - mz) ELSE py END AS y,
       CASE longest WHEN 'z' THEN mz + (py - my) ELSE pz END AS z,
       CASE longest WHEN 'x' THEN -scaled.ny ELSE scaled.nx END AS nx,
       CASE longest WHEN 'x' THEN scaled.nx WHEN 'z' THEN -scaled.nz ELSE scaled.ny END AS ny,
       CASE longest WHEN 'z' THEN scaled.ny ELSE scaled.nz END AS nz
FROM scaled
JOIN (SELECT mesh_id, avg(px) AS mx, avg(py) AS my, avg(pz) AS mz FROM scaled GROUP BY mesh_id) USING (mesh_id)
