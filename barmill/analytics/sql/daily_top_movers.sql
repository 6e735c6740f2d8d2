SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER ranking)::INTEGER AS place, ticker, daily_return, close, volume
FROM ({{daily_returns}})
WHERE daily_return <> 0
WINDOW ranking AS (
    PARTITION BY date, daily_return > 0 ORDER BY round(abs(daily_return), 10) DESC, ticker
)
QUALIFY place <= 10
