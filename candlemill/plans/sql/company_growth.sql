SELECT company, starting_price, final_price, percent_growth FROM stakes
