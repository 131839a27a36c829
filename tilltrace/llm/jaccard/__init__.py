"""Exact Jaccard self-join on word shingles using a count-vector R-tree. See `join` for the entry points."""
