-- Both folders' rows with parsed counted and label flags.
with {{_scan}}
select folder, file_id, name, row_seq, object_id, centroids_x, centroids_y, aspect_ratio, area, frames,
       scores,
       lower(regexp_replace(coalesce(counted, ''), '^\s+|\s+$', '', 'g')) in ('true', '1', '1.0') as counted,
       coalesce(ground_truth not in ('False Positive', '0', '0.0'), true) as ground_truth
from scan
