"""Jobs that prepare text corpora for training language models.

Every job takes ``(spark, data_dir)``; the operators underneath take and
return DataFrames.  Operators read only the columns they name, so other
columns of the input may have any name, and they return only their own.
"""
