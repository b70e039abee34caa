"""Column expressions shared by the jobs: validity, buckets, splits and vector maths."""
