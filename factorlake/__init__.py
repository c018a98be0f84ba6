"""factorlake: value-factor stock screening and rebalancing on Spark DataFrames.

The package turns raw exchange listings, stored statement web pages and broker
replies into a small-cap universe, per-share fundamentals, factor rankings and
equal-weight rebalance plans for many snapshots and accounts at once.

Layout:

* ``functions``  -- Column expressions (code padding, number parsing, ratios).
* ``sources``    -- typed readers and writers of the raw and stored tables,
                    including the HTML statement-table extractor.
* ``operators``  -- DataFrame -> DataFrame steps (universe, fundamentals,
                    ranking, accounts, rebalance, history analytics).
* ``plans``      -- end-to-end jobs that read a table folder and return a result.
* ``streaming``  -- Structured Streaming jobs that keep the latest state tables.
"""

__version__ = "0.1.0"
