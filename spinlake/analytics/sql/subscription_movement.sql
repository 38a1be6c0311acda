WITH sightings AS (
    SELECT date_trunc('month', start_time)::DATE AS month, max(level) = 'paid' AS pays,
           lag(max(level) = 'paid') OVER (PARTITION BY user_id ORDER BY start_time) AS paid_before
    FROM app_events WHERE user_id <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, start_time
),
months AS (
    SELECT month, count(*) FILTER (paid_before IS NULL) AS joined_paying,
           count(*) FILTER (NOT paid_before) AS upgrades, count(*) FILTER (NOT pays) AS downgrades
    FROM sightings WHERE pays <> coalesce(paid_before, false) GROUP BY ALL
)
SELECT *,
       (sum(joined_paying + upgrades - downgrades) OVER (ORDER BY month))::BIGINT AS paying_at_end
FROM months
