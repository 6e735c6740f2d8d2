-- Fragment: whether the raw table refuses a bar.
(date IS NULL OR ticker IS NULL OR length(ticker) > 20
 OR greatest(abs(open), abs(high), abs(low), abs(close), abs(adj_close), 0) >= 99999999.99995)
