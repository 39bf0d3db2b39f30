-- uses: event_cells
WITH entries AS (
    SELECT sector_name, month_start, unnest([0, 1, 2, 3]) AS block,
           unnest(['const', 'sector:' || sector_name, 'month:' || strftime(month_start, '%Y-%m'),
                   'exposure:' || strftime(month_start, '%Y-%m')]) AS term,
           unnest([1, 1, 1, pc1]) AS value
    FROM event_cells)
SELECT sector_name, month_start, dense_rank() OVER (ORDER BY block, term) - 1 AS column_index,
       term, value
FROM (FROM entries WHERE term <> 'exposure:2022-11'
      QUALIFY block IN (0, 3) OR term > min(term) OVER (PARTITION BY block))
