-- Airport ranking over a view of cleaned rows, without the airport mean column.
-- The view holds origin, op_unique_carrier, cancelled, and dep_delay and
-- arr_delay in whole minutes with early or missing as 0; NULL origins are
-- already left out.  One aggregation pass gives the carrier sums; the airport
-- mean is a window over those sums.
WITH carrier_sums AS (
  SELECT
    origin,
    op_unique_carrier,
    COUNT(*) AS num_flights,
    SUM(dep_delay) AS dep_sum,
    SUM(arr_delay) AS arr_sum,
    SUM(cancelled) AS cancelled_sum
  FROM {view}
  GROUP BY origin, op_unique_carrier
),
carrier_means AS (
  SELECT
    origin,
    op_unique_carrier,
    num_flights,
    try_divide(dep_sum, num_flights) AS avg_dep_delay,
    try_divide(arr_sum, num_flights) AS avg_arr_delay,
    CAST(try_divide(cancelled_sum, num_flights) AS DOUBLE) AS cancellation_rate,
    try_divide(SUM(dep_sum) OVER (PARTITION BY origin),
               SUM(num_flights) OVER (PARTITION BY origin)) AS airport_avg_dep_delay
  FROM carrier_sums
)
SELECT
  origin,
  op_unique_carrier,
  num_flights,
  avg_dep_delay,
  avg_arr_delay,
  cancellation_rate,
  avg_dep_delay - airport_avg_dep_delay AS dep_delay_diff,
  RANK() OVER (PARTITION BY origin ORDER BY avg_dep_delay) AS rank
FROM carrier_means
