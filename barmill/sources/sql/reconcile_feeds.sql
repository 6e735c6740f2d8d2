WITH storable AS (
    SELECT source, delivery_id, date, ticker, {{stored_prices}}
    FROM (SELECT * FROM ({{union_feeds}})
          WHERE date IS NOT NULL AND ticker IS NOT NULL AND coalesce(volume, 0) >= 0
            AND close >= 0 AND close < 99999999.99995)
), last_words AS (
    SELECT source, date, ticker, last(close ORDER BY delivery_id, close) AS close
    FROM storable
    GROUP BY source, date, ticker
)
SELECT date, ticker,
       max(close) FILTER (source = 'vendor') AS vendor_close,
       max(close) FILTER (source = 'json') AS json_close,
       max(close) FILTER (source = 'feed') AS feed_close
FROM last_words
GROUP BY date, ticker
HAVING count(DISTINCT close) > 1
