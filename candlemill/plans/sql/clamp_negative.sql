SELECT company, trade_date, adj_close FROM silver
