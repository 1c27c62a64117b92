"""Reports and jobs: each report is a pure DataFrame -> DataFrame function;
each ``run_*`` function reads the tables from a folder and calls it."""
