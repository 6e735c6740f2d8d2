-- Fragment: the non-null entries of each request's list.
SELECT * FROM (
    SELECT run_id, triggered_at, generate_subscripts(tickers, 1)::INTEGER AS list_position,
           unnest(tickers) AS ticker
    FROM run_requests
)
WHERE ticker IS NOT NULL
