"""Column expressions shared by the jobs: JSON paths, epoch times, arrays, SQL functions."""
