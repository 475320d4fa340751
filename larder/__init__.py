"""larder: Spark-native analytics for a meal-kit company's warehouse.

The package turns raw warehouse tables (customers, addresses, taste survey,
suppliers, a city gazetteer, recipes, nutrition and the web click stream) into
reports and clean tables, written entirely as Spark DataFrame plans.

Layout:

* ``larder.sources``   - declared table schemas, readers and snapshot sinks.
* ``larder.functions`` - column expressions (key cleaning, distance, JSON fields).
* ``larder.operators`` - reusable DataFrame operators (geocoding, exact nearest
  neighbour and radius search, per-group ranking, sequence numbering, graph
  components, set similarity).
* ``larder.plans``     - end-to-end jobs, one function per report or table.
* ``larder.streaming`` - Structured Streaming versions of the click-stream jobs.
"""

__version__ = "0.2.0"
