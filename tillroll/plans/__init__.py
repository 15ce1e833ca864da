"""Jobs over a folder of Parquet tables, and multi-step pipelines."""
