SELECT ticker, company, file_name FROM listed
