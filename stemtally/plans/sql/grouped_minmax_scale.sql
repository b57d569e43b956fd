-- Counted rows' normalized track speed.
with {{_scan}},
{{_features}}
select r.folder, r.file_id, r.row_seq,
       (r.mean_velocity_fps - m.lo) / case when m.hi - m.lo < 2.22e-15 then 1 else m.hi - m.lo end as normalized_speed
from rowsx r join mm m using (folder, file_id)
