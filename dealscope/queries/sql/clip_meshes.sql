SELECT mesh_id, triangle_id,
       max(number) FILTER (corner = 0) AS v0, max(number) FILTER (corner = 1) AS v1,
       max(number) FILTER (corner = 2) AS v2
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY mesh_id ORDER BY vertex_id) - 1 AS number
    FROM (
        SELECT mesh_id, triangle_id, unnest([0, 1, 2]) AS corner, unnest([v0, v1, v2]) AS vertex_id
        FROM $complete_faces JOIN $mesh_boxes USING (mesh_id)
        WHERE mean_y <= center_y
    )
)
GROUP BY ALL
