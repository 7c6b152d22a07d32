"""Sources of table data and catalog metadata: Parquet folders and JDBC databases."""
