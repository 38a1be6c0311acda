WITH parsed AS (
    SELECT *, regexp_extract(
               replace(user_agent, '"', ''),
               '^([A-Za-z]+)/[0-9.]+ \(([A-Za-z]+); ([A-Za-z]+) ',
               ['app', 'device', 'os']
           ) AS client
    FROM app_events
)
SELECT nullif(client.app, '') AS app, nullif(client.device, '') AS device,
       nullif(client.os, '') AS os, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Error') AS errors,
       count(DISTINCT nullif(user_id, '')) AS users
FROM parsed GROUP BY ALL
