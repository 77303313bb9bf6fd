"""Column expressions and naming utilities. Nothing in this package triggers a Spark job."""
