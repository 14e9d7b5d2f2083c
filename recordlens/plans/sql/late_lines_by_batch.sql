-- Lines, late lines and worst delay per batch day.
WITH d AS (SELECT TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_day, received_at FROM record_lines),
t AS (SELECT batch_day, (epoch_us(received_at) - epoch_us(CAST(batch_day AS TIMESTAMP))) / 3600000000.0 AS delay FROM d WHERE batch_day IS NOT NULL)
SELECT batch_day, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE delay >= 24)::BIGINT AS n_late, max(delay)::DOUBLE AS max_delay_hours
FROM t GROUP BY 1
