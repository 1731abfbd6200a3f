"""Hospital medallion pipeline: five raw feeds to Bronze, Silver and Gold.

* ``feeds``   -- the source registry (one row per feed) and feed settings.
* ``bronze``  -- land each feed with record hash, source row number, duplicate
  flag and lineage; a feed that cannot be read fails alone.
* ``silver``  -- validate, deduplicate and pseudonymise each feed.
* ``gold``    -- eight KPIs with traffic-light status and department tables.
* ``run``     -- the daily run in dependency order, with audit rows and an
  optional quarantine of failed rows.
* ``reports`` -- patient profiles, readmissions, lab flag checks, NULL limits
  and approximate dashboard figures.
"""
