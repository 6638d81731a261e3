-- uses: usable_rows
SELECT row_id, ticker, date,
       c[1] AS lag_0, c[2] AS lag_1, c[3] AS lag_2, c[4] AS lag_3, c[5] AS lag_4,
       c[6] AS lag_5, c[7] AS lag_6, c[8] AS lag_7, c[9] AS lag_8, c[10] AS lag_9,
       c[11] AS lag_10, c[12] AS lag_11, c[13] AS lag_12, c[14] AS lag_13, c[15] AS lag_14,
       c[16] AS lag_15, c[17] AS lag_16, c[18] AS lag_17, c[19] AS lag_18, c[20] AS lag_19
FROM (
    SELECT *, list_reverse(list(close) OVER (PARTITION BY ticker ORDER BY date, row_id ROWS 19 PRECEDING)) AS c
    FROM usable_rows
)
