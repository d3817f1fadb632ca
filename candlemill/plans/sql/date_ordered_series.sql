SELECT company, trade_date, close_price FROM silver ORDER BY trade_date, company
