WITH closed AS (
    SELECT * FROM stock_prices WHERE close IS NOT NULL
), spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM closed GROUP BY ticker
), expected AS (
    SELECT DISTINCT ticker, date
    FROM spans JOIN listings USING (ticker) JOIN trading_days USING (market)
    WHERE date BETWEEN first_date AND last_date
)
SELECT e.date, e.ticker, c.date AS source_date, c.close,
       if(c.date < e.date, 0, c.volume) AS volume, c.date < e.date AS filled
FROM expected e ASOF JOIN closed c ON e.ticker = c.ticker AND e.date >= c.date
