"""Complete jobs: each reads a folder of recorded tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` and applies the operators with the
reporting parameters of the deployment (report instant, windows, limits),
which are module constants so a team can change them in one place.
"""
