-- Supplier deposits and balances due inside the statement period against supplier payments.
WITH period AS (SELECT min(date) AS lo, max(date) AS hi FROM bank_transactions),
p AS (
  SELECT po.*, round_even(total_cost_gbp / 2, 2) AS deposit, total_cost_gbp - round_even(total_cost_gbp / 2, 2) AS balance,
         coalesce(deposit_paid_at BETWEEN lo AND hi, false) AS dep_in, coalesce(balance_paid_at BETWEEN lo AND hi, false) AS bal_in
  FROM purchase_orders po, period
), e AS (
  SELECT coalesce(sum(CASE WHEN dep_in THEN deposit ELSE 0 END) + sum(CASE WHEN bal_in THEN balance ELSE 0 END), 0) AS expected,
         count(*) FILTER (WHERE dep_in OR bal_in) AS contributing
  FROM p
), a AS (
  SELECT coalesce(sum(abs(coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0))), 0) AS actual FROM bank_transactions WHERE contains(upper(description), 'SWIFT XFER')
)
SELECT CAST(expected AS DECIMAL(38,2)) AS expected, CAST(actual AS DECIMAL(38,2)) AS actual,
       CAST(contributing AS BIGINT) AS contributing, CAST(0.01 * greatest(contributing, 1) AS DECIMAL(38,2)) AS allowed
FROM e, a, period
WHERE period.lo IS NOT NULL AND abs(expected - actual) > 0.01 * greatest(contributing, 1)
