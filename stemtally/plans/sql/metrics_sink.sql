-- One record per run id: the latest, FINISHED first, then the greater mean error.
select run_id, run_name, model_version, started_at, logged_at, status, mean_error, max_error,
       mean_diff, max_diff, n_files
from (select *, row_number() over (partition by run_id order by logged_at desc,
             (status = 'FINISHED') desc, mean_error desc nulls last) as rk from metric_runs)
where rk = 1
