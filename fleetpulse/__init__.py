"""Log and host-health analytics for a fleet of machines, built on PySpark."""

__version__ = "0.1.0"
