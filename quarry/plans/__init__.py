"""Analyses and whole jobs, one module per dataset.

* ``matches``  one-day match results: preparation, team records, grounds, seasons.
* ``books``    books, readers and ratings: filters, best titles, age bands, summaries.
* ``sales``    sales lines: revenue rankings, per-order amounts, months, product pairs.
* ``movies``   movie catalogue and ratings: means, rankings, genres, activity, profiles.
* ``shop``     marketplace orders: counts, status mix, approval latency, geography.
* ``shows``    TV shows: cleaning the staging table, schema checks, rankings.
* ``profiles`` column types and NULL counts of any table.
"""
