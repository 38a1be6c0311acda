WITH free AS (
    SELECT user_id AS id, min(ts) AS began FROM listener_plays WHERE level = 'free' GROUP BY ALL
),
offered AS (
    SELECT f.*, min(ts) AS offer FROM free f
    LEFT JOIN app_events ON user_id = id AND page = 'Upgrade' AND ts >= began GROUP BY ALL
),
agreed AS (
    SELECT o.*, min(ts) AS agreement FROM offered o
    LEFT JOIN app_events ON user_id = id AND page = 'ConfirmUpgrade' AND ts >= offer GROUP BY ALL
),
paying AS (
    SELECT a.*, min(ts) AS paid_play FROM agreed a
    LEFT JOIN plays ON user_id = id AND level = 'paid' AND ts >= agreement GROUP BY ALL
)
SELECT year(epoch_ms(began))::INT AS year, month(epoch_ms(began))::INT AS month,
       count(*) AS free_listeners, count(offer) AS saw_offer, count(agreement) AS confirmed,
       count(paid_play) AS played_paid, median((agreement - began) / 86400000) AS median_days
FROM paying GROUP BY ALL
