"""Build, maintain and query an e-commerce data warehouse on Apache Spark."""
