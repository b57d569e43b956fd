-- Smallest frame number per track.
with {{_scan}}
select folder, file_id, object_id, min(frames) as first_frame
from scan group by folder, file_id, object_id
