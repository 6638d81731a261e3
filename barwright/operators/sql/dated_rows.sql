-- Raw rows with the date that their file name gives, or null.
SELECT *,
       CASE WHEN regexp_full_match(file_name, 'b3_[0-9]{8}\.parquet') AND file_name[4:7] <> '0000'
            THEN try_strptime(file_name[4:11], '%Y%m%d')::DATE END AS date
FROM raw_bars
