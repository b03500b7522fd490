WITH grids AS (
    SELECT cloud_id, sqrt((max(x) - min(x)) ** 2 + (max(y) - min(y)) ** 2 + (max(z) - min(z)) ** 2) AS diagonal,
           if(diagonal = 0, 1, diagonal / 120) AS size,
           min(x) - size / 2 AS x0, min(y) - size / 2 AS y0, min(z) - size / 2 AS z0
    FROM cloud_points
    GROUP BY cloud_id
)
SELECT cloud_id, i, j, k, x0 + (i + 0.5) * size AS cx, y0 + (j + 0.5) * size AS cy, z0 + (k + 0.5) * size AS cz,
       count(*) AS n_points
FROM (
    SELECT *, floor((x - x0) / size)::BIGINT AS i, floor((y - y0) / size)::BIGINT AS j,
           floor((z - z0) / size)::BIGINT AS k
    FROM cloud_points JOIN grids USING (cloud_id)
)
GROUP BY ALL
