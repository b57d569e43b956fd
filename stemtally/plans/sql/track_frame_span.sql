-- Track row counts and spans.
with {{_scan}}
select folder, file_id, object_id, count(*) as n_rows, cast(max(frames) - min(frames) as double) as span
from scan group by folder, file_id, object_id
