SELECT department, quantile_cont(CAST(charge_amount AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(charge_amount AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(charge_amount AS DOUBLE), 0.75) AS q75
FROM billing_claims WHERE charge_amount IS NOT NULL GROUP BY department
