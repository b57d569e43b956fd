-- Object counts per folder and name.
with {{_scan}},
{{_features}},
rule_input as (select * from feat),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_scored_objects}}
select folder, name, count(*) as n_objects, sum(y) as y, cast(sum(y_pred) as double) as y_pred
from objects group by folder, name
