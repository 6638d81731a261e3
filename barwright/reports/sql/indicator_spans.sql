-- uses: bars
SELECT ticker, date, span, len(closes)::INT AS bars, max_hi, min_lo,
       list_sum(list_transform(closes, lambda c, i: c * pow(decay, i - 1)))
           / list_sum(list_transform(closes, lambda c, i: if(c IS NULL, NULL, pow(decay, i - 1)))) AS ema,
       vwap
FROM (
    SELECT ticker, date, span, (span - 1) / (span + 1) AS decay,
           max(high) OVER w AS max_hi, min(low) OVER w AS min_lo, list_reverse(list(close) OVER w) AS closes,
           sum(close * vol) OVER w / nullif(sum(vol) OVER w, 0) AS vwap
    FROM (SELECT *, unnest([5, 50, 200]) AS span FROM bars)
    WINDOW w AS (PARTITION BY ticker, span ORDER BY date ROWS span - 1 PRECEDING)
)
