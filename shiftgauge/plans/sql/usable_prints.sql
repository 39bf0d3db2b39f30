-- The readable quotes and observations of declared series.
WITH prints AS (
    SELECT 'quotes' AS feed, series_id, received_at, replace(close_price, ',', '') AS figure,
           CASE WHEN regexp_full_match(quote_date, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}')
                THEN try_strptime(quote_date, '%b %d, %Y')::DATE END AS day
    FROM price_quotes
    UNION ALL
    SELECT 'observations', series_id, received_at, value,
           CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(observation_date AS DATE) END
    FROM series_observations)
SELECT feed, series_id, series_name, day, date_trunc('month', day)::DATE AS month_start,
       received_at, try_cast(figure AS DOUBLE) AS value
FROM prints JOIN series_catalog USING (series_id, feed)
WHERE year(day) >= 1 AND regexp_full_match(figure, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')
