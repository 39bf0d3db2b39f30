-- uses: pre_cutoff_fit
SELECT x_id, y_id, day AS observation_date, received_at, y_value,
       (y_value - intercept) / coefficient AS y_on_x_scale
FROM (SELECT series_id AS y_id, received_at, try_cast(observation_date AS DATE) AS day,
             try_cast(value AS DOUBLE) AS y_value
      FROM series_observations
      WHERE regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(value, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)'))
JOIN pre_cutoff_fit USING (y_id)
WHERE day >= '2020-03-01' AND coefficient <> 0
