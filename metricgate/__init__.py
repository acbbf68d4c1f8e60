"""metricgate: governed KPI reporting on Spark.

Raw sales rows are standardized, validated and deduplicated; invalid rows are
quarantined with a reason; eight data-quality checks gate publication; a
monthly KPI fact with seven governed measures is built, compared with targets,
reconciled to its source and published together with a CSV extract, a JSON
refresh log and report tables. Row-level security filters the fact per user.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
