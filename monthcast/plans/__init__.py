"""The business questions, as lazy DataFrames. A plan stores nothing and starts no job."""
