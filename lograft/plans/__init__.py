"""Jobs: each takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per input table.
"""
