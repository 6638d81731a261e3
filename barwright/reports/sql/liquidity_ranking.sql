-- uses: bars
SELECT *, row_number() OVER ranking AS position, turnover / sum(turnover) OVER (PARTITION BY month) AS share,
       sum(turnover) OVER ranking / sum(turnover) OVER (PARTITION BY month) AS running_share
FROM (
    SELECT date_trunc('month', date)::DATE AS month, ticker, count(*)::INT AS sessions,
           sum(close * vol ORDER BY date) AS turnover
    FROM bars
    WHERE close > 0 AND vol > 0
    GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY month ORDER BY turnover DESC, ticker)
