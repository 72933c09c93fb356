"""paylens: product and campaign analytics for a salary-advance product on Spark.

Reports are plain DataFrame functions over the source tables (advances,
marketing messages, accounts, employments, employers and their groups)
with an explicit as-of date. See the README for the list of jobs.
"""

__version__ = "0.1.0"
