SELECT channel, CAST(count(*) AS BIGINT) AS paid_rows, CAST(avg(pay_latency_minutes) AS DOUBLE) AS avg_minutes,
  min(pay_latency_minutes) AS min_minutes, max(pay_latency_minutes) AS max_minutes
FROM fact WHERE pay_latency_minutes IS NOT NULL GROUP BY channel
