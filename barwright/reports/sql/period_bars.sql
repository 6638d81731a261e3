-- uses: bars
SELECT ticker, period, date_trunc(period, date)::DATE AS period_start, count(*)::INT AS sessions,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS op, max(high) AS hi, min(low) AS lo,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS cl,
       sum(vol)::BIGINT AS vol, sum(close * vol) / nullif(sum(vol), 0) AS vwap
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars)
GROUP BY ALL
