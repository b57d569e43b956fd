-- Strict-majority vote per object of the production model's predictions.
with {{_scan}},
{{_features}},
rule_input as (select * from feat),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_scored_objects}}
select folder, name, object_id, n_rows, n_positive, y_pred from objects
