"""Growth analytics on Spark for cumulative counts that arrive as daily snapshots.

The package uses four common DataFrame layouts:

* a *panel* has the columns ``country, locale, admin2, day, confirmed`` and no unique key; duplicate rows are summed;
* *totals* have one row per entity and day, so the row count per entity is bounded by the number of calendar days;
* *history arrays* hold the same totals in one row per entity, with ``day`` and ``confirmed`` as arrays;
* a *growth table* has one row per entity, with its metrics as of the latest day.
"""

__version__ = "0.1.0"
