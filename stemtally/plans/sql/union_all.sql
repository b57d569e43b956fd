-- Both folders stacked.
with {{_scan}}
select folder, file_id, row_seq, object_id, centroids_x, centroids_y, aspect_ratio, area,
       frames, scores, counted, ground_truth
from scan
