-- uses: newest_quotes
SELECT date, ticker, high, low, open, close, vol, frame_id FROM newest_quotes
