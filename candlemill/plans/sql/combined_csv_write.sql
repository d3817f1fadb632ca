SELECT * EXCLUDE (company), company FROM staged
