-- uses: bars
SELECT 'b3_daily/raw/' || file_name AS object_key, date, records, total_vol,
       coalesce(len([d FOR d IN range(previous + 1, date, INTERVAL 1 DAY) IF isodow(d) <= 5]), 0)::INT
           AS weekdays_missing
FROM (
    SELECT file_name, date, count(*) AS records, sum(vol)::BIGINT AS total_vol,
           lag(date) OVER (ORDER BY date) AS previous
    FROM bars
    GROUP BY file_name, date
)
