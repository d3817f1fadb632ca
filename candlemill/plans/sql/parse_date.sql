SELECT company, date_text, trade_date FROM file_lines
