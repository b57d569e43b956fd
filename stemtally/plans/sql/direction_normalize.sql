-- Velocities after the per-file direction rule.
with {{_scan}},
{{_features}}
select folder, file_id, row_seq, case when d.flipped then -v.v_raw else v.v_raw end as velocity, d.flipped
from vel v join dir d using (folder, file_id)
