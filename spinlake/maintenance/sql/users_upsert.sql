SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER (PARTITION BY user_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM latest_profiles
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC NULLS LAST, is_new) = 1
