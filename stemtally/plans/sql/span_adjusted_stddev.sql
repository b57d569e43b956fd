-- Area standard deviation per frame of span, per track.
with {{_scan}},
{{_features}}
select folder, file_id, object_id, std_area / nullif(span, 0) as adj_std_area from trk
