-- The highest-numbered version's pending report with max and mean error.
with {{_scan_pending}},
{{_features}},
{{_balance}},
rule_input as (select * from balanced),
rule as (select rule_feature, rule_cutoff from model_versions order by version desc limit 1),
{{_rule}},
{{_report}}
select name, y, y_pred, diff, error, max(error) over () as max_error, avg(error) over () as mean_error
from report
