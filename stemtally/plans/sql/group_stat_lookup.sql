-- Every row with its track's statistics.
with {{_scan}},
{{_features}}
select v.folder, v.file_id, v.row_seq, v.object_id, t.span, t.first_frame,
       case when d.flipped then -t.mean_raw else t.mean_raw end as mean_velocity_fps,
       t.std_area, t.std_area / nullif(t.span, 0) as adj_std_area
from vel v join trk t using (folder, file_id, object_id) join dir d using (folder, file_id)
