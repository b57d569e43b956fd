-- Counted, scaled rows dropped for a missing feature.
with {{_scan}},
{{_features}}
select folder, file_id, row_seq, object_id,
       case when centroids_x is null then 'centroids_x' when centroids_y is null then 'centroids_y'
            when aspect_ratio is null then 'aspect_ratio' when area is null then 'area'
            when frames is null then 'frames' when scores is null then 'scores'
            when velocity is null then 'velocity' when mean_velocity_fps is null then 'mean_velocity_fps'
            when std_area is null then 'std_area' when adj_std_area is null then 'adj_std_area'
            when dist_between_apps is null then 'dist_between_apps'
            when adjusted_frames is null then 'adjusted_frames' end as first_missing
from scaled
where centroids_x is null or centroids_y is null or aspect_ratio is null or area is null
   or frames is null or scores is null or velocity is null or mean_velocity_fps is null
   or std_area is null or adj_std_area is null or dist_between_apps is null or adjusted_frames is null
