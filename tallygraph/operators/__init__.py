"""Table operators: DataFrame transformations that are independent of file I/O and jobs."""
