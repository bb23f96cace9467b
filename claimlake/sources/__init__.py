"""Where tables come from and go to: CSV releases, Parquet folders and the warehouse."""
