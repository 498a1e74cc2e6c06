"""Jobs: each reads the stored tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults of the study; jobs that keep tables write them under the session's
shared work folder (see :mod:`tickframe.session`) and return what they wrote,
read back.
"""
