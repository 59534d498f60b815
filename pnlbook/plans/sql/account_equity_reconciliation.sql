SELECT effective_date, login, equity, c AS components, equity - c AS difference
FROM (SELECT *, coalesce(deposits, 0) + coalesce(balance_from_bonus, 0) + coalesce(bonus, 0) + coalesce(balance_fixed, 0)
                + coalesce(inactivity_fee, 0) + coalesce(interest, 0) + coalesce(brokeree_fee, 0)
                + coalesce(open_trade_totals, 0) + coalesce(close_trade_totals, 0) AS c
      FROM hist_account_pnl WHERE equity IS NOT NULL) x
WHERE abs(equity - c) > 0.01
