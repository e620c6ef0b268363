"""Weekly retail demand analytics and forecasting on Apache Spark."""
