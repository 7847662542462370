"""Customer and order analytics on Spark, from uploaded files to published reports."""

__version__ = "0.1.0"
