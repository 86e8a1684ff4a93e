-- Per job: runs by final state, mean and max duration of completed runs, failure rate.
WITH e AS (SELECT DISTINCT * FROM run_events),
runs AS (
  SELECT namespace, job, run_id,
         min(event_time) FILTER (WHERE event_type = 'START') AS start_time,
         max(event_time) FILTER (WHERE event_type IN ('COMPLETE', 'FAIL')) AS end_time
  FROM e GROUP BY namespace, job, run_id),
closing AS (
  SELECT e.namespace, e.job, e.run_id, bool_or(e.event_type = 'FAIL') AS any_fail
  FROM e JOIN runs r USING (namespace, job, run_id)
  WHERE e.event_type IN ('COMPLETE', 'FAIL') AND e.event_time = r.end_time
  GROUP BY e.namespace, e.job, e.run_id),
audit AS (
  SELECT r.namespace, r.job,
         CASE WHEN r.end_time IS NULL THEN 'OPEN' WHEN c.any_fail THEN 'FAIL' ELSE 'COMPLETE' END AS final_state,
         (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000000.0 AS duration_seconds
  FROM runs r LEFT JOIN closing c USING (namespace, job, run_id))
SELECT namespace, job, count(*) AS runs,
       count(*) FILTER (WHERE final_state = 'COMPLETE') AS completed,
       count(*) FILTER (WHERE final_state = 'FAIL') AS failed,
       count(*) FILTER (WHERE final_state = 'OPEN') AS open,
       avg(duration_seconds) FILTER (WHERE final_state = 'COMPLETE') AS mean_seconds,
       max(duration_seconds) FILTER (WHERE final_state = 'COMPLETE') AS max_seconds,
       (count(*) FILTER (WHERE final_state = 'FAIL'))::DOUBLE / count(*) AS failure_rate
FROM audit GROUP BY namespace, job
