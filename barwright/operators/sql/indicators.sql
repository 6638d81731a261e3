-- The four indicators of the relation named series, unrounded. Lists fix the order of the additions.
SELECT * EXCLUDE (closes, turnovers, total_vol),
       list_sum(list_transform(closes, lambda c, i: c * pow(19 / 21, i - 1)))
           / list_sum(list_transform(closes, lambda c, i: if(c IS NULL, NULL, pow(19 / 21, i - 1)))) AS ema_20d,
       list_sum(turnovers) / nullif(total_vol, 0) AS vwap_20d
FROM (
    SELECT *,
           max(high) OVER ten AS max_10d,
           min(low) OVER ten AS min_10d,
           list_reverse(list(close) OVER twenty) AS closes,
           list(close * vol) OVER twenty AS turnovers,
           sum(vol) OVER twenty AS total_vol
    FROM series
    WINDOW ten AS (PARTITION BY ticker ORDER BY date, row_id ROWS 9 PRECEDING),
           twenty AS (PARTITION BY ticker ORDER BY date, row_id ROWS 19 PRECEDING)
)
