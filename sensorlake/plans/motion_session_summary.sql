-- Runs of one activity per subject and sensor, ordered by device clock and action.
WITH records AS (
{{ingest_motion}}
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY usid, sensor ORDER BY ts, action) AS place FROM records
), steps AS (
  SELECT *, ts::HUGEINT - lag(ts) OVER w AS step, lag(action) OVER w IS DISTINCT FROM action AS starts
  FROM placed WINDOW w AS (PARTITION BY usid, sensor ORDER BY place)
), runs AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY usid, sensor ORDER BY place) AS run FROM steps
)
SELECT usid, sensor, action, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       max(step)::DECIMAL(20, 0) AS max_step
FROM runs GROUP BY usid, sensor, run, action
