"""seatcast: standing-risk analytics for bus smart-card data on Apache Spark.

The package turns raw card taps into a labelled ride roster (occupancy,
headways, who stood and for how long), profiles and splits that roster,
trains two boosted-tree models with Spark MLlib (will the rider stand, and
for how long), and scores planned rides in batch or as a stream with a
low / medium / high warning level.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
:mod:`seatcast.plans` wire them to tables and take all paths as arguments.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
