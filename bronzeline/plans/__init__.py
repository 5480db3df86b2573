"""Complete jobs over a landing folder: bronze loads, landing reports, current tables and analytics.

Every job takes ``(spark, root)``, where ``root`` is the folder that holds the
landing tables, and returns a DataFrame.
"""
