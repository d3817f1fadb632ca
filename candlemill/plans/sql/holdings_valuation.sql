SELECT
    holding_id, holdings.portfolio_id, holdings.principal, entry_date, starting_price, final_date,
    final_price, percent_growth, present_value
FROM holdings LEFT JOIN valued_holdings USING (holding_id)
