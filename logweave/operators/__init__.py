"""Composable DataFrame -> DataFrame operators.

Each operator is a thin, named composition of Spark's own relational
operators so that Catalyst can push filters, prune columns and plan partial
aggregation; none of them moves data through the driver.
"""
