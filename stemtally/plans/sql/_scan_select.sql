select distinct folder, file_id, split_part(file_id, '.', 1) as name, row_seq, object_id,
           case when isnan(centroids_x) then null else centroids_x end as centroids_x,
           case when isnan(centroids_y) then null else centroids_y end as centroids_y,
           case when isnan(aspect_ratio) then null else aspect_ratio end as aspect_ratio,
           case when isnan(area) then null else area end as area,
           frames,
           case when isnan(scores) then null else scores end as scores,
           counted, ground_truth
    from detections
    where file_id like '%.csv' and file_id not like '%/%'
