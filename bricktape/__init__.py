"""PySpark jobs for stock prices, property sales and their data quality checks."""
