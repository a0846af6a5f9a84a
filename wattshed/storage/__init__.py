"""Table storage: Parquet directories committed by swapping a version pointer."""
