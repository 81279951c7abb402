"""Reading, writing, listing and inspecting Parquet data."""
