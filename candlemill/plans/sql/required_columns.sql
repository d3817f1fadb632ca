SELECT * EXCLUDE (company) FROM staged
