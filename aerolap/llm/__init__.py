"""Preparing training text at scale: filters, de-duplication, mixing, tokens, search.

Every module is one operator: functions from DataFrames to DataFrames, plus one job
function of (spark, data_dir) that applies it to a stored table.  Nothing is collected
to the driver but tables whose size a documented parameter bounds.
"""
