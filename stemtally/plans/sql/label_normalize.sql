-- Label text and its boolean reading.
with {{_scan}}
select folder, file_id, row_seq, ground_truth as raw,
       coalesce(ground_truth not in ('False Positive', '0', '0.0'), true) as ground_truth
from scan
