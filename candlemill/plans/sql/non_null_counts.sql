SELECT count(COLUMNS(*)) FROM bronze
