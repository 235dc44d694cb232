"""Column expressions shared by the jobs: time, hashing and text."""
