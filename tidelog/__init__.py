"""PySpark batch and streaming jobs for keyed JSON event logs."""

__version__ = "0.1.0"
