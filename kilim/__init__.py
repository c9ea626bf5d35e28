"""kilim: Spark jobs for a carpet maker's planning, sales forecasting, auditing and dashboard data.

The package is organised by role:

* ``kilim.sources``   - readers and writers (typed tables, workbooks, JDBC, partitioned sinks)
* ``kilim.functions`` - column expressions (parsing, cleaning, calendar and area formulas)
* ``kilim.operators`` - reusable DataFrame operators (profiles, quantile tiers, fuzzy pairs,
                        grouped exact cover, per-series forests, table diffs)
* ``kilim.plans``     - the business jobs composed from the above
* ``kilim.streaming`` - incremental and streaming versions of the jobs
"""

__version__ = "0.1.0"
