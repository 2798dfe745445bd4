"""Spark jobs that provide customer-review analytics for sales teams.

Package layers, from lowest to highest:

* ``functions``: column expressions for text, dates, numbers, JSON and CSV.
* ``sources``: input tables, warehouse tables and the shared scratch directory.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``learning``: models trained on the stored reviews.
* ``plans``: resumable batch jobs that update a warehouse.
* ``streaming``: streaming equivalents of the batch jobs.
* ``queries``: predefined entry points that take a SparkSession and an input table directory.
"""

__version__ = "0.1.0"
