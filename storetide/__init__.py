"""Store foot-traffic analytics on PySpark, from raw sensor scans to published reports."""

__version__ = "0.1.0"
