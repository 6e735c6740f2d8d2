SELECT DISTINCT date, ticker, close, volume FROM ({{sound_feed}})
