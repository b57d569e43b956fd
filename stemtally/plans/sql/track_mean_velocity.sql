-- Mean direction-corrected velocity per track.
with {{_scan}},
{{_features}}
select folder, file_id, object_id, case when d.flipped then -t.mean_raw else t.mean_raw end as mean_velocity_fps
from trk t join dir d using (folder, file_id)
