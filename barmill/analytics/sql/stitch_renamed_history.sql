SELECT date, coalesce(current_ticker, s.ticker) AS ticker, s.ticker AS stored_as,
       open, high, low, close, adj_close, volume
FROM stock_prices s LEFT JOIN ({{resolve_ticker_renames}}) ON old_ticker = s.ticker
QUALIFY row_number() OVER (
    PARTITION BY date, coalesce(current_ticker, s.ticker) ORDER BY coalesce(hops, 0), id DESC
) = 1
