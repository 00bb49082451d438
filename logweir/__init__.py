"""Web-log analytics on Spark: parse logs, measure popularity and latency, flag malicious requests."""

__version__ = "0.1.0"
