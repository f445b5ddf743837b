"""Jobs over the project's tables. Each job takes (spark, folder) where the folder holds
the tables as <name>.parquet, and returns its result as a DataFrame."""
