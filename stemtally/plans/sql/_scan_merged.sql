-- The merged training set: every pending file, and each history file that no
-- pending file replaces, as one folder named 'merged'.
scan_all as (
    {{_scan_select}}
),
scan as (
    select 'merged' as folder, file_id, name, row_seq, object_id, centroids_x, centroids_y,
           aspect_ratio, area, frames, scores, counted, ground_truth
    from scan_all s
    where folder = 'pending'
       or (folder = 'history'
           and file_id not in (select file_id from scan_all where folder = 'pending'))
)
