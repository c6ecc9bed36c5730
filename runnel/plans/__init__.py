"""Table-level plans: each function reads the tables of a folder and returns
the DataFrame of one job or report."""
