-- Gate, production evaluation on pending and the retraining decision.
with {{_scan_pending}},
{{_features}},
{{_balance}},
rule_input as (select * from balanced),
rule as (select rule_feature, rule_cutoff from model_versions where alias = 'production'),
{{_rule}},
{{_report}},
{{_summary}},
gate as (
    select count(*) as n_files from recordings
    where folder = 'pending' and file_id like '%.csv' and file_id not like '%/%'
)
select g.n_files, g.n_files >= 15 as ready,
       (select version from model_versions where alias = 'production') as model_version,
       case when g.n_files >= 15 then s.mean_error end as mean_error,
       case when g.n_files >= 15 then s.max_error end as max_error,
       case when g.n_files >= 15 then not coalesce(not isnan(s.mean_error) and s.mean_error <= 10.0, false)
            else false end as retrain
from gate g, summary s
