SELECT cloud_id, count(*) AS n_points, count(r + g + b) = count(*) AS has_colors,
       sqrt((max(x) - min(x)) ** 2 + (max(y) - min(y)) ** 2 + (max(z) - min(z)) ** 2) AS diagonal,
       if(diagonal = 0, 1, diagonal / 120) AS voxel_size, n_voxels
FROM cloud_points
JOIN (SELECT cloud_id, count(*) AS n_voxels FROM $voxelize_clouds GROUP BY cloud_id) USING (cloud_id)
GROUP BY cloud_id, n_voxels
