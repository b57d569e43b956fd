-- The production model's pending report stored under run id 'report'.
with {{_scan_pending}},
{{_features}},
{{_balance}},
rule_input as (select * from balanced),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_report}}
select 'report' as run_id, 'ModelMonitoring' as run_name,
       (select version from model_versions where alias = 'production') as model_version,
       name, y, y_pred, diff, error
from report
