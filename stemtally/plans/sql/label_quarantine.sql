-- Rows with an unknown label spelling.
with {{_scan}}
select folder, file_id, row_seq, object_id, ground_truth as raw from scan
where ground_truth is null
   or ground_truth not in ('True Positive', 'False Positive', '1', '0', '1.0', '0.0')
