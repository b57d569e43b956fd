-- Counted rows' speed-weighted span.
with {{_scan}},
{{_features}}
select folder, file_id, row_seq, adjusted_frames from unscaled
