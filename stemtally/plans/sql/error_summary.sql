-- Per folder: max and mean absolute difference and error.
with {{_scan}},
{{_features}},
rule_input as (select * from feat),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_scored_objects}},
c as (select folder, name, sum(y) as y, cast(sum(y_pred) as double) as y_pred from objects group by folder, name),
r as (select folder, name, y - y_pred as diff,
             case when y <> 0 then 100 * abs(y - y_pred) / y
                  when y - y_pred <> 0 then 'Infinity'::double end as error from c)
select folder, count(*) as n_names, max(abs(diff)) as max_diff, avg(abs(diff)) as mean_diff,
       max(error) as max_error, avg(error) as mean_error
from r group by folder
