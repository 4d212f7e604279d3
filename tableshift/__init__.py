"""tableshift: take stock of a data lake's catalog, plan and move its tables, and analyse who may reach them.

Every job is a plain function from DataFrames (or a session and a folder of exported listings) to a
DataFrame, built from stock Spark SQL operators so that Catalyst plans it and the work is spread over
the cluster.
"""

__version__ = "0.1.0"
