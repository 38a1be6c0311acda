"""A PySpark data lake for a music streaming service.

Loads raw JSON feeds (a song catalogue and an app event log) into a Parquet star schema, which is
then updated, audited and analysed. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
