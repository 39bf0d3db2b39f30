-- uses: merge_series
SELECT month_start,
       if(count(*) OVER (PARTITION BY series_name, month_start) = 1,
          series_name, series_name || ' [' || series_id || ']') AS series_name,
       value
FROM merge_series
