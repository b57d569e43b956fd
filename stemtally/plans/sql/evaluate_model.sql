-- Production model's per-name count report on the balanced pending rows.
with {{_scan_pending}},
{{_features}},
{{_balance}},
rule_input as (select * from balanced),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_report}}
select name, y, y_pred, diff, error from report
