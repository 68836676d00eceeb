"""starloom: a dimensional sales warehouse built on Spark DataFrames.

Lands order-management extracts in bronze, quarantines duplicate and invalid
rows, keeps cleansed row history in silver, and assembles a surrogate-keyed
star schema in gold that answers order-value, delivery, growth, segment and
churn questions.
"""

__version__ = "0.3.0"
