"""Analytics and audits as DataFrame transformations, for both stored batches and silver tables.

Windows in this package either rank with a limit, which Spark applies before the shuffle, or run
over data already reduced to one row per key and day (or period). No window partition therefore
holds all rows of a hot key.
"""
