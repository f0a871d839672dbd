-- uses: minute_returns
SELECT pair, ts::DATE AS bar_date, count(*) AS n_returns, sqrt(sum(log_return ** 2)) AS realized_vol,
       sqrt(coalesce(sum(log_return ** 2) FILTER (log_return < 0), 0)) AS downside_vol,
       max(abs(log_return)) AS max_abs_return
FROM minute_returns
GROUP BY ALL
