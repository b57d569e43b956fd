-- Per file: rows, velocities, mean raw velocity, flip.
with {{_scan}},
{{_features}}
select folder, file_id, count(*) as n_rows, count(v_raw) as n_velocities, avg(v_raw) as mean_velocity,
       coalesce(avg(v_raw) < 0, false) as flipped
from vel group by folder, file_id
