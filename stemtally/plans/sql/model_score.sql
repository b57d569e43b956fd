-- Production predictions for every feature row of both folders.
with {{_scan}},
{{_features}},
rule_input as (select * from feat),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}}
select folder, file_id, row_seq, name, object_id, ground_truth, y_pred from scored
