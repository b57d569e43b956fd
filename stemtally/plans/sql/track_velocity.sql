-- Raw velocity per row, in file order within each track.
with {{_scan}}
select folder, file_id, row_seq, object_id,
       (centroids_x - lag(centroids_x) over w)
         / nullif(cast(frames - lag(frames) over w as double), 0) as velocity
from scan
window w as (partition by folder, file_id, object_id order by row_seq)
