"""Jobs over the stored tables of a data folder; each takes (spark, folder)."""
