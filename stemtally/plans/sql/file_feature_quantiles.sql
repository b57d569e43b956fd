-- The per-file robust-scaler fit of each feature.
with {{_scan}},
{{_features}},
long as (
    select * from (select folder, file_id, centroids_x, centroids_y, aspect_ratio, area, frames, scores,
                          velocity, mean_velocity_fps, std_area, adj_std_area, dist_between_apps,
                          adjusted_frames
                   from unscaled)
    unpivot include nulls (v for feature in (
        centroids_x, centroids_y, aspect_ratio, area, frames, scores, velocity, mean_velocity_fps,
        std_area, adj_std_area, dist_between_apps, adjusted_frames))
),
fq as (
    select folder, file_id, feature, count(v) as n_values, quantile_cont(v, 0.25) as q25,
           quantile_cont(v, 0.5) as median, quantile_cont(v, 0.75) as q75
    from long group by folder, file_id, feature
)
select folder, file_id, feature, n_values, q25, median, q75,
       case when q75 - q25 is null or q75 - q25 < 2.22e-15 then 1.0 else q75 - q25 end as divisor
from fq
