"""hydroroll: roll water-use estimates reported per watershed, service area or
power plant up to annual totals per state or county, as Spark DataFrame jobs.

Subpackages:

* ``functions``  -- Column expressions: id normalisation, no-data masks, unit
  conversions, calendar helpers, rounding.
* ``sources``    -- readers and writers: headed CSV, very wide month-by-unit CSV,
  boundary and crosswalk layers, reports and map layers.
* ``operators``  -- DataFrame -> DataFrame building blocks: cleaning, annual
  means, apportioning through crosswalks, zone sums, pivots, sorts.
* ``plans``      -- end-to-end conversions (states, counties), their reports,
  map layers, restartable multi-dataset runs and data-quality checks.
* ``streaming``  -- incremental versions that keep results current as records
  arrive late.
"""

__version__ = "0.1.0"
