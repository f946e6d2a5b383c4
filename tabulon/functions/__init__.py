"""Column expressions shared by the jobs.  Everything here builds Spark
``Column`` objects, so the work runs inside the JVM next to the data."""
