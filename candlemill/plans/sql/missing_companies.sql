SELECT ticker FROM universe EXCEPT SELECT ticker FROM price_bars
