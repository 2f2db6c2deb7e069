WITH spans AS (
    SELECT exchange, symbol, event_ts, max(spread) AS spread, least(
        event_ts + INTERVAL 5 SECOND, lead(event_ts) OVER (PARTITION BY exchange, symbol ORDER BY event_ts)
    ) AS end_ts
    FROM stored_rows
    WHERE event_ts IS NOT NULL AND spread IS NOT NULL
    GROUP BY exchange, symbol, event_ts
), pieces AS (
    SELECT *, epoch_us(least(end_ts, minute_start + INTERVAL 1 MINUTE))
        - epoch_us(greatest(event_ts, minute_start)) AS us
    FROM (SELECT *, date_trunc('minute', event_ts) + to_minutes(unnest([0, 1])) AS minute_start FROM spans)
)
SELECT exchange, symbol, minute_start, sum(us)::BIGINT AS covered_us,
    coalesce(sum(us) FILTER (spread <= 0), 0)::BIGINT AS crossed_us,
    sum(spread * us) / sum(us) AS mean_spread
FROM pieces
WHERE us > 0
GROUP BY ALL
