"""Spark jobs that turn repeated household health questionnaires into analysis tables.

* ``functions``: column expressions (recoding, dates, text, patterns, deterministic random values).
* ``operators``: schema-agnostic DataFrame operators (histories, joins, imputation, validation, weights).
* ``sources``: input tables, landed files, warehouse tables and exports.
* ``plans``: batch jobs, built from the three packages above.
* ``streaming``: streaming jobs that process files as they arrive.
"""

__version__ = "0.1.0"
