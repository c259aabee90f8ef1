SELECT series_id, obs_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM macro_obs
