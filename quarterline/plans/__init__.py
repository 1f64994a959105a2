"""The jobs, each a DataFrame-in, DataFrame-out function.

Modules group the jobs by the data they work on: ``filings`` (archives of
submissions and facts), ``prices`` (security master, daily prices, quotes),
``risk`` (market beta), ``dataset`` (the company-by-quarter panel and its
features), ``explore`` (profiles and summaries), ``models`` (splits,
classifiers and scores).  The ``*_sql`` modules beside them state the same
results in DuckDB SQL over the input tables, for testing.
"""
