SELECT count(*) - count(COLUMNS(*)) FROM bronze
