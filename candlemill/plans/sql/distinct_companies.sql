SELECT DISTINCT company FROM silver
