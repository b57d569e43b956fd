-- The retraining rule over the kept monitoring records.
select run_id, model_version, started_at, mean_error,
       not coalesce(not isnan(mean_error) and mean_error <= 10.0, false) as retrain_due
from (select *, row_number() over (partition by run_id order by logged_at desc,
             (status = 'FINISHED') desc, mean_error desc nulls last) as rk from metric_runs)
where rk = 1 and run_name = 'ModelMonitoring'
