"""Input sources: report files in a bucket and the lab's Parquet tables."""
