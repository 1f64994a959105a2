"""quarterline: company fundamentals joined to market prices, as Spark jobs.

The package turns quarterly filing archives, a security master, daily price
history, a market index and a vendor quote feed into a company-by-quarter
panel with market beta, financial ratios and next-quarter return classes,
then profiles that panel and trains and evaluates classifiers on it.

Layout:

* ``functions``  column expressions (dates, IEEE division, rounding, classes)
* ``sources``    table readers, delimited/zip file scans, a versioned stage store
* ``operators``  reusable DataFrame operators (modes, statistics, sampling,
                 neighbours, metrics)
* ``plans``      the jobs themselves, each a DataFrame-in, DataFrame-out
                 function, with DuckDB SQL that states the same result
* ``streaming``  Structured Streaming versions of the refresh jobs
* ``jobs``       one ``(spark, root)`` entry point per job, reading the input
                 tables from the folder ``root``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
