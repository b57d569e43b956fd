-- The first balanced training row (draw 0), 12 features.
with {{_scan_merged}},
{{_features}},
{{_balance}}
select centroids_x, centroids_y, aspect_ratio, area, frames, scores, velocity, mean_velocity_fps,
       std_area, adj_std_area, dist_between_apps, adjusted_frames
from balanced where draw_id = 0
