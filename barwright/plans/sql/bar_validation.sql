-- uses: dated_rows
SELECT row_id, file_name, ticker,
       concat_ws(',',
           if(date IS NULL, 'bad_file_name', NULL),
           if(coalesce(ticker, '') = '', 'no_ticker', NULL),
           if(ticker <> '' AND row_id < max(row_id) OVER (PARTITION BY file_name, ticker), 'superseded', NULL),
           if(open + high + low + close IS NULL, 'null_price', NULL),
           if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
           if(high < low OR open > high OR close > high OR open < low OR close < low, 'bad_range', NULL),
           if(vol IS NULL OR vol < 0, 'bad_volume', NULL)) AS reasons
FROM dated_rows
QUALIFY reasons <> ''
