-- Sample standard deviation of area per track.
with {{_scan}}
select folder, file_id, object_id, stddev_samp(area) as std_area
from scan group by folder, file_id, object_id
