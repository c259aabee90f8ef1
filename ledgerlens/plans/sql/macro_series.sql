WITH d AS (SELECT DISTINCT series_id, obs_date, value FROM macro_obs WHERE series_id IN ('CPIAUCSL', 'UNRATE'))
SELECT obs_date,
       max(CASE WHEN series_id = 'CPIAUCSL' THEN value END) AS CPIAUCSL,
       max(CASE WHEN series_id = 'UNRATE' THEN value END) AS UNRATE
FROM d GROUP BY obs_date
