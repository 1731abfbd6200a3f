WITH c AS (SELECT DISTINCT * FROM billing_claims)
SELECT insurance_provider, count(*) AS claims, count(*) FILTER (WHERE claim_status = 'Approved') AS approved,
       count(*) FILTER (WHERE claim_status = 'Denied') AS denied, count(*) FILTER (WHERE claim_status = 'Pending') AS pending,
       100.0::DOUBLE * count(*) FILTER (WHERE claim_status = 'Approved') / count(*) AS approval_rate_pct,
       coalesce(sum(charge_amount), 0) AS total_charged, coalesce(sum(payment_amount), 0) AS total_paid,
       avg(payment_date - billing_date) AS mean_days_to_pay
FROM c GROUP BY insurance_provider
