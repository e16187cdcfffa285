"""Spark-native processing of satellite imagery held as pixel tables.

Scenes, cloud probability, quarterly composite tiles, mosaics and feature stacks
are ordinary DataFrames keyed by grid coordinates ``x`` (east) and ``y``
(south).  The modules build masks, composites, mosaics, gap-filled series,
rolling time-series statistics and texture features as declarative Spark
plans, and file the results as partitioned tables.

Packages:

* ``sources``   - table readers with declared schemas, file listings,
  GeoJSON areas of interest and GeoTIFF raster files.
* ``functions`` - column expressions: quarters, layer names, geometry and
  window statistics.
* ``operators`` - DataFrame-to-DataFrame operators: masking, morphology,
  compositing, mosaicking, temporal and spatial features.
* ``plans``     - end-to-end jobs that read a folder of tables and return or
  write their result.
* ``streaming`` - Structured Streaming jobs that keep tables current as
  scenes arrive.
"""

__version__ = "0.1.0"
