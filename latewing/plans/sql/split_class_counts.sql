-- Per split and label, the row counts of the largest-remainder quota rule (ties to the lower label).
WITH {labelled_flights},
counts AS (SELECT ARRIVAL_DELAYED, count(*) AS n_c FROM labelled GROUP BY ALL),
tot AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS n_train FROM counts),
base AS (
  SELECT c.ARRIVAL_DELAYED, c.n_c, (t.n_train * c.n_c) // t.n AS fl, (t.n_train * c.n_c) % t.n AS rem, t.n_train
  FROM counts c, tot t
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, ARRIVAL_DELAYED) AS rk,
         n_train - sum(fl) OVER () AS leftover
  FROM base
),
quota AS (SELECT ARRIVAL_DELAYED, n_c, fl + CAST(rk <= leftover AS BIGINT) AS n_tr FROM ranked)
SELECT 'train' AS split, ARRIVAL_DELAYED, n_tr AS rows FROM quota
UNION ALL
SELECT 'test' AS split, ARRIVAL_DELAYED, n_c - n_tr AS rows FROM quota
