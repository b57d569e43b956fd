-- The per-file feature table of both folders.
with {{_scan}},
{{_features}}
select * from feat
