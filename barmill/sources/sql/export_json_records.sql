SELECT date, ticker, round(open, 10) AS open, round(high, 10) AS high, round(low, 10) AS low,
       round(close, 10) AS close, round(adj_close, 10) AS adj_close, volume,
       'date,ticker,open,high,low,close,adj_close,volume' AS record_keys
FROM ({{clean_feed}})
