SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                        OR adj_close IS NULL OR volume IS NULL) AS incomplete,
       count(*) FILTER (high < low) AS high_below_low,
       count(*) FILTER (open < low OR open > high) AS open_outside,
       count(*) FILTER (close < low OR close > high) AS close_outside,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
                        OR adj_close <= 0) AS nonpositive_prices,
       count(*) FILTER (volume = 0) AS zero_volumes
FROM stock_prices
GROUP BY ticker
