"""Rail, tourism and carbon analytics on Spark.

The package turns GTFS timetables, station statistics, tourist points of
interest and emission factors into clean tables and answers questions over
them: which direct trains link two places, what lies near a station, how a
journey's emissions compare with car, coach and plane, and how stations rank
on tourism, ridership, accessibility and punctuality.

Layout:

* ``functions``  column expressions (numbers, dates, names, distances, ids)
* ``operators``  reusable DataFrame operators (dedup, ranking, spatial joins,
  text matching)
* ``sources``    readers and writers (GTFS archives, POI documents, factor CSV,
  snapshots)
* ``plans``      the jobs: silver, dimensions, facts, scores, search, dashboard
* ``streaming``  continuous POI document ingestion
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
