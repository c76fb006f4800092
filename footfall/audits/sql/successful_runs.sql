SELECT
    run_id,
    make_timestamp(epoch_us(started_at)) AS started_at,
    make_timestamp(epoch_us(started_at))::DATE AS run_day,
    ifnull(full_refresh, false) AS full_refresh
FROM job_runs
WHERE outcome = 'success'
