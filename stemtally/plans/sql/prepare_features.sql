-- Scaled 12-feature rows of both folders.
with {{_scan}},
{{_features}}
select * from feat
