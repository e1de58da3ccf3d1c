-- Carrier report over a view of cleaned rows.
-- The view holds op_unique_carrier, origin, month, cancelled and arr_delay,
-- where arr_delay is already in whole minutes with early or missing as 0.
-- Rows are summed per carrier, airport and month first (a hash aggregation
-- of algebraic sums), then rolled up; the month set is collected from the
-- small monthly table.
WITH monthly AS (
  SELECT
    op_unique_carrier,
    origin,
    month,
    COUNT(*) AS n,
    MIN(arr_delay) AS d_min,
    MAX(arr_delay) AS d_max,
    SUM(arr_delay) AS d_sum,
    SUM(cancelled) AS c_sum
  FROM {view}
  GROUP BY op_unique_carrier, origin, month
)
SELECT
  op_unique_carrier,
  origin,
  SUM(n) AS num_flights,
  TRY_CAST(MIN(d_min) AS INT) AS min_arr_delay,
  TRY_CAST(MAX(d_max) AS INT) AS max_arr_delay,
  try_divide(SUM(d_sum), SUM(n)) AS avg_arr_delay,
  CAST(try_divide(SUM(c_sum), SUM(n)) AS DOUBLE) AS cancellation_rate,
  array_sort(collect_set(month)) AS months_active
FROM monthly
GROUP BY op_unique_carrier, origin
