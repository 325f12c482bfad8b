"""hubsight: Spark jobs for community-hub activity analytics.

Hubs run programmes (playgroups, homework clubs, language classes, ...) and
record every held activity with participant and volunteer counts.  This
package turns that raw export into cleaned activity rows, hub-year feature
tables, growth rates, segment models, attendance profiles, regression-based
driver rankings and a few "what is around this place?" spatial joins.

Every operator is a plain function ``DataFrame -> DataFrame`` built from Spark
SQL expressions, joins, aggregates and windows, so the same code runs on a
laptop sample and on a cluster.

Layout:

* ``sources``    table readers with declared schemas, export ingestion
* ``functions``  column-level helpers (null rules, calendar, text, geometry)
* ``operators``  DataFrame operators (cleaning, features, reports, segments,
                 regression, spatial, change feed)
* ``plans``      whole jobs that read a data folder and run one analysis
* ``streaming``  Structured Streaming jobs over the activity change feed
"""

__version__ = "0.1.0"
