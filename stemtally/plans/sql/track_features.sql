-- Per track: every unscaled statistic and its label share.
with {{_scan}},
{{_features}},
extra as (
    select folder, file_id, object_id, count(*) as n_rows,
           sum(case when lower(regexp_replace(counted, '^\s+|\s+$', '', 'g')) in ('true', '1', '1.0') then 1 else 0 end) as n_counted,
           avg(case when coalesce(ground_truth not in ('False Positive', '0', '0.0'), true) then 1.0 else 0.0 end) as label_share
    from scan group by folder, file_id, object_id
)
select t.folder, t.file_id, t.object_id, e.n_rows, e.n_counted, t.first_frame, t.span,
       case when d.flipped then -t.mean_raw else t.mean_raw end as mean_velocity_fps,
       t.std_area, t.std_area / nullif(t.span, 0) as adj_std_area, e.label_share
from trk t join dir d using (folder, file_id) join extra e using (folder, file_id, object_id)
