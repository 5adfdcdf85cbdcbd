"""specflow: turn semi-structured specification records into validated warehouse tables.

Records are fetched from a REST API over a parameter grid, kept as JSON snapshots,
normalized with native Spark expressions, checked against range and required-field
rules, and loaded into a warehouse table whose declared definition survives every load.
"""

__version__ = "0.1.0"
