-- Feature rows with keys apart and the features in registered order.
with {{_scan}},
{{_features}}
select folder, file_id, row_seq, name, object_id, ground_truth, centroids_x, centroids_y, aspect_ratio,
       area, frames, scores, velocity, mean_velocity_fps, std_area, adj_std_area, dist_between_apps,
       adjusted_frames
from feat
