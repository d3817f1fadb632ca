SELECT * FROM bronze WHERE adj_close < 0
