-- Stage runs: first START, latest closing event (FAIL wins a tie), state and duration.
WITH e AS (SELECT DISTINCT * FROM run_events),
runs AS (
  SELECT namespace, job, run_id,
         min(event_time) FILTER (WHERE event_type = 'START') AS start_time,
         max(event_time) FILTER (WHERE event_type IN ('COMPLETE', 'FAIL')) AS end_time,
         count(*) AS events
  FROM e GROUP BY namespace, job, run_id),
closing AS (
  SELECT e.namespace, e.job, e.run_id, bool_or(e.event_type = 'FAIL') AS any_fail
  FROM e JOIN runs r USING (namespace, job, run_id)
  WHERE e.event_type IN ('COMPLETE', 'FAIL') AND e.event_time = r.end_time
  GROUP BY e.namespace, e.job, e.run_id)
SELECT r.namespace, r.job, r.run_id, r.start_time, r.end_time,
       CASE WHEN r.end_time IS NULL THEN 'OPEN' WHEN c.any_fail THEN 'FAIL' ELSE 'COMPLETE' END AS final_state,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000000.0 AS duration_seconds,
       r.events
FROM runs r LEFT JOIN closing c USING (namespace, job, run_id)
