"""Jobs over a data folder: each reads the stored tables it needs and returns a DataFrame.

Functions here take ``(spark, tables_dir)``; jobs that write files also take
output paths.  The heavy lifting lives in :mod:`airshed.operators`.
"""
