-- Fragment: the feed with NaN and infinite prices as null.
SELECT bar_id, run_id, fetched_at, date, ticker,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close,
       volume
FROM bar_feed
