"""Tillhouse: a retail data warehouse on Apache Spark that loads source CSV files into a validated star schema."""
