WITH c AS (
    SELECT currency FROM live_rates UNION SELECT currency FROM fx_rates
    UNION SELECT currency FROM account_groups WHERE currency IS NOT NULL
)
SELECT c.currency, l.fx_to_eur AS live_fx_to_eur, f.fx_to_eur, (l.fx_to_eur - f.fx_to_eur) / f.fx_to_eur AS relative_difference,
       c.currency IN (SELECT currency FROM account_groups WHERE currency IS NOT NULL) AS used_by_groups
FROM c LEFT JOIN live_rates l ON l.currency = c.currency LEFT JOIN fx_rates f ON f.currency = c.currency
