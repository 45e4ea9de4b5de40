"""Nightly loads of a bank's data warehouse and card-fraud reporting on Spark."""
