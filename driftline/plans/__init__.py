"""Whole jobs: each reads the tables it needs from a data folder, runs the
operators, writes its side outputs and returns its main result.  Every job
function takes ``(spark, data_dir)``."""
