-- Per folder and name: counts and error of the production model, unbalanced.
with {{_scan}},
{{_features}},
rule_input as (select * from feat),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
objects as (
    select folder, name, object_id, avg(case when ground_truth then 1.0 else 0.0 end) as y,
           case when 2 * sum(case when y_pred then 1 else 0 end) > count(*) then 1.0 else 0.0 end as y_pred
    from scored group by folder, name, object_id
),
c as (select folder, name, sum(y) as y, sum(y_pred) as y_pred from objects group by folder, name)
select folder, name, y, y_pred, y - y_pred as diff,
       case when y <> 0 then 100 * abs(y - y_pred) / y
            when y - y_pred <> 0 then 'Infinity'::double end as error
from c
