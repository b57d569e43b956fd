-- Balanced training rows of the merged set.
with {{_scan_merged}},
{{_features}},
{{_balance}}
select * from balanced
