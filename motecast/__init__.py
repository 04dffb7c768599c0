"""Fine particulate matter (PM2.5) analytics and exceedance forecasting on Apache Spark."""

__version__ = "0.1.0"
