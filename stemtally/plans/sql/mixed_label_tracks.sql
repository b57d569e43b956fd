-- Tracks with both labels.
with {{_scan}},
l as (select folder, file_id, object_id,
             coalesce(ground_truth not in ('False Positive', '0', '0.0'), true) as gt from scan)
select folder, file_id, object_id, count(*) as n_rows, sum(case when gt then 1 else 0 end) as n_true
from l group by folder, file_id, object_id
having sum(case when gt then 1 else 0 end) > 0 and sum(case when gt then 0 else 1 end) > 0
