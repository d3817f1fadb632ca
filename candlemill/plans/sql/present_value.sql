SELECT company, percent_growth, present_value FROM stakes
