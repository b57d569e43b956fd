-- Mean label and voted prediction per object.
with {{_scan}},
{{_features}},
rule_input as (select * from feat),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_scored_objects}}
select folder, name, object_id, y, cast(y_pred as double) as y_pred from objects
