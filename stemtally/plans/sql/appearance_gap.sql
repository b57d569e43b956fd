-- Appearance gaps of counted tracks.
with {{_scan}},
{{_features}}
select folder, file_id, object_id, dist_between_apps from gap
