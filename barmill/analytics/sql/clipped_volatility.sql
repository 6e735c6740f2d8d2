WITH RECURSIVE passes AS (
    SELECT ticker, list(daily_return) AS kept, 0 AS pass_no
    FROM ({{daily_returns}})
    WHERE bar_no > 1
    GROUP BY ticker
    HAVING count(*) >= 2
    UNION ALL
    SELECT ticker, inliers, pass_no + 1
    FROM (SELECT *, [r FOR r IN kept IF abs(r - mean) <= greatest(3 * deviation, 1e-9)] AS inliers
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes))
    WHERE len(inliers) < len(kept)
)
SELECT ticker, max(len(kept))::INTEGER AS returns, min(len(kept))::INTEGER AS kept,
       max(pass_no) AS rounds,
       arg_min(list_stddev_samp(kept), pass_no) AS plain_volatility,
       arg_max(list_avg(kept), pass_no) AS clipped_mean,
       arg_max(list_stddev_samp(kept), pass_no) AS clipped_volatility
FROM passes
GROUP BY ticker
