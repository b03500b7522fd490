WITH faces AS (
    SELECT welded.*, area FROM $weld_meshes welded JOIN $complete_faces USING (mesh_id, triangle_id)
), edges AS (
    SELECT DISTINCT mesh_id, triangle_id, area, list_sort(unnest([[v0, v1], [v1, v2], [v2, v0]])) AS edge FROM faces
)
SELECT * FROM faces
ANTI JOIN (
    SELECT mesh_id, triangle_id FROM edges
    WHERE edge[1] <> edge[2]
    QUALIFY row_number() OVER (PARTITION BY mesh_id, edge ORDER BY area DESC, triangle_id) > 2
) USING (mesh_id, triangle_id)
