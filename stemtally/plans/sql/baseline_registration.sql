-- Version 1 on the balanced history rows, as the first metrics record.
with scan_all as (
    {{_scan_select}}
),
scan as (select * from scan_all where folder = 'history'),
{{_features}},
{{_balance}},
rule_input as (select * from balanced),
rule as (select rule_feature, rule_cutoff from model_versions where version = 1),
{{_rule}},
{{_report}},
{{_summary}}
select 'Registering Initial Production Model' as run_name, cast(1 as bigint) as model_version,
       n_names, mean_error, max_error, mean_diff, max_diff
from summary
